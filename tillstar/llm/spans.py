"""Byte span removal helpers shared by the passage deduplication operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

SPAN_REMOVAL_SCHEMA = (
    "removed array<struct<start: int, stop: int>>, kept_bytes binary, kept_text string"
)

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def remove_spans(text: bytes, spans: list[Span]) -> tuple[list[Span], bytes, str]:
    """Remove spans and return a ``SPAN_REMOVAL_SCHEMA`` row. Only ``kept_text`` drops partial UTF-8 characters."""
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    segments = [
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]
    return (
        spans,
        b"".join(segments),
        "".join(segment.decode(errors="ignore") for segment in segments),
    )


def count_removed_bytes() -> Column:
    """Return the total byte length of the spans in the ``removed`` column."""
    return aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )
