"""Reports over the star schema.

To avoid join skew, facts are pre-aggregated before dimension joins where possible, which reduces a high-volume
customer or product to one row. Otherwise they are joined through ``join_dimensions``, which salts hot keys.
"""
