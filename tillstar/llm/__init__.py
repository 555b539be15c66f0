"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenisation and search.

The rest of the library does not depend on this package. Its operators take documents with a bigint ``doc_id`` and a
``text`` column, and treat null text as an empty string. Operators named ``with_...`` preserve every input row and add
columns; an input column with the same name as an added column is replaced, and all others pass through unchanged.
"""
