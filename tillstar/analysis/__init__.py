"""Statistical analysis of any table: column summaries, correlations, trends and regression.

Columns are selected by data type. Null and NaN both count as missing.
"""
