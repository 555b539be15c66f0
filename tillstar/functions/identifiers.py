"""Deterministic row identifiers that are stable across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string

from tillstar.functions.columns import concat_text


def derive_uuid(parent_uuid: str, key: Column) -> Column:
    """Build a UUID from the prefix of a random ``parent_uuid`` and all 64 bits of a bigint key.

    Distinct keys never collide, and the shared prefix makes the column compress well.
    """
    key_hex = format_string("%016x", key)
    return concat_text(
        parent_uuid[:17],
        key_hex.substr(1, 1),
        "-8",
        key_hex.substr(2, 3),
        "-",
        key_hex.substr(5, 12),
    )
