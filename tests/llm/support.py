"""Helpers for building small corpora, and brute-force reference implementations that share no code with the operators."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillstar.functions.columns import create_small_df

Document = tuple[int | None, str | None]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "variant",
        "start",
        "count",
        "size",
        "row",
        "end",
        "digest",
        "bucket",
        "node",
        "component",
        "cell",
        "part",
    ),
    *(
        "owned",
        "borders",
        "target",
        "token",
        "page",
        "pieces",
        "first",
        "holder",
        "score",
        "a.b",
    ),
)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_small_df(spark, list(rows), StructType.fromDDL(schema))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    arrow_table = df.toArrow()
    assert {
        value
        for name in CONFLICTING_COLUMN_NAMES
        for value in arrow_table[name].to_pylist()
    } == {"mine"}


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_text(seed: int | str, num_words: int) -> str:
    """Generate text from random words, so that different seeds produce unrelated texts."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=6))
        for _ in range(num_words)
    )


def find_repeated_spans(
    docs: Sequence[Document], window_size: int = 50
) -> list[list[tuple[int, int]]]:
    """Return, for each document, the maximal byte spans covered by windows that also occur under a lower id."""
    seen_windows = set()
    spans_by_doc = [[] for _ in docs]
    id_index_pairs = sorted(
        (doc_id, index) for index, (doc_id, _) in enumerate(docs) if doc_id is not None
    )
    for _, id_group in groupby(id_index_pairs, lambda pair: pair[0]):
        current_windows = set()
        for _, index in id_group:
            data = (docs[index][1] or "").encode()
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - window_size + 1):
                current_windows.add(data[start : start + window_size])
                if data[start : start + window_size] in seen_windows:
                    duplicate_mask[start : start + window_size] = b"\1" * window_size
            spans_by_doc[index] = [
                match.span() for match in re.finditer(b"\1+", duplicate_mask)
            ]
        seen_windows |= current_windows
    return spans_by_doc


def remove_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del data[start:stop]
    return bytes(data)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def find_similar_groups(docs: Sequence[Document], shingle_size: int) -> dict[int, int]:
    """Map each id to the lowest id in its connected component, linking pairs with Jaccard similarity of at least 0.8."""
    shingle_sets = [
        (doc_id, shingle_set(text, shingle_size))
        for doc_id, text in docs
        if doc_id is not None
    ]
    components, inverted_index = {
        doc_id: doc_id for doc_id, _ in shingle_sets
    }, defaultdict(list)
    for index, (doc_id, shingles) in enumerate(shingle_sets):
        for candidate, overlap in Counter(
            candidate for shingle in shingles for candidate in inverted_index[shingle]
        ).items():
            low, high = sorted(
                (components[doc_id], components[shingle_sets[candidate][0]])
            )
            if low != high and 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[candidate][1]) - overlap
            ):
                components = {
                    member: low if label == high else label
                    for member, label in components.items()
                }
        for shingle in shingles:
            inverted_index[shingle].append(index)
    return components
