"""Shuffle-free BPE encoding and decoding of text columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.columns import column
from tillstar.llm.tables import whole_text
from tillstar.llm.tasks import prepare_workers, with_computed_columns
from tillstar.llm.transducers import (
    DecodingTable,
    EncodingTable,
    StreamDecoder,
    StreamEncoder,
)
from tillstar.llm.vocabulary import Vocabulary
from tillstar.sources import files

# Texts and token ids are fed to the transducers in chunks of this length.
CHUNK_SIZE = 1 << 15


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read the vocabulary from a ``tokenizer.json`` on any file system accessible to Spark."""
    return Vocabulary.parse(files.read_text(spark, path))


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column: an array, or little-endian uint32 bytes if ``packed`` is set.

    No special tokens are added, but any that appear literally in the text map to their ids. Null and empty texts
    produce no tokens. Encoding is deterministic, and texts and words are never truncated.
    """
    prepare_workers(docs.sparkSession)
    encoding_table = docs.sparkSession.sparkContext.broadcast(EncodingTable(vocabulary))

    def encode(texts: Sequence[str]) -> Iterator[tuple]:
        encoder = StreamEncoder(encoding_table.value)
        for text in texts:
            ids = np.frombuffer(
                b"".join(encoder.feed(*chunk) for chunk in _iter_chunks(text)), np.int32
            )
            yield (ids.astype("<u4").tobytes() if packed else ids,)

    return with_computed_columns(
        docs, encode, f"token_ids {'binary' if packed else 'array<int>'}", whole_text()
    )


def with_decoded_text(
    df: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Decode array or packed ``token_ids`` into a ``decoded`` column. Null input and unknown ids produce no text.

    If the vocabulary has no decoder, the raw tokens are joined with spaces unless ``readable`` is set.
    """
    prepare_workers(df.sparkSession)
    decoding_table = df.sparkSession.sparkContext.broadcast(
        DecodingTable(vocabulary, readable)
    )

    def decode(values: Sequence[bytes | np.ndarray | None]) -> Iterator[tuple]:
        for value in values:
            ids = (
                value
                if isinstance(value, np.ndarray)
                else np.frombuffer(value or b"", "<u4")
            )
            decoder = StreamDecoder(decoding_table.value)
            yield (
                "".join(
                    decoder.feed(chunk.tolist(), is_last)
                    for chunk, is_last in _iter_chunks(ids)
                ),
            )

    return with_computed_columns(df, decode, "decoded string", column("token_ids"))


def _iter_chunks(sequence: str | np.ndarray) -> Iterator[tuple]:
    """Split a sequence into ``(chunk, is_last)`` pairs."""
    return (
        (sequence[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(sequence))
        for start in range(0, len(sequence), CHUNK_SIZE)
    )
