"""Queries that run the corpus operators with standard settings on a folder of ``<table>.parquet`` files.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding). For operators that transform text, the queries report output sizes and digests.
"""

from __future__ import annotations

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    struct,
    try_element_at,
    when,
)

from tillstar.llm import toxicity
from tillstar.llm.archive_reader import read_archives
from tillstar.llm.archive_writer import PAGE_ID_HEADER, write_archives
from tillstar.llm.chunk_dedup import with_repeated_chunks_removed
from tillstar.llm.minhash import MinHash
from tillstar.llm.mixing import MixConfig, mix_sources
from tillstar.llm.near_duplicates import near_duplicate_groups
from tillstar.llm.neighbours import build_index, nearest_neighbours
from tillstar.llm.spans import count_removed_bytes
from tillstar.llm.suffix_dedup import with_repeats_removed
from tillstar.llm.tables import text_bytes
from tillstar.llm.tokenization import read_vocabulary, with_decoded_text, with_token_ids
from tillstar.llm.url_filter import (
    ALLOW,
    BLOCK,
    SPAM_RULES,
    build_rule_table,
    with_url_verdicts,
)
from tillstar.llm.vocabulary import Vocabulary
from tillstar.operators.joins import Lookup, join_where_needed
from tillstar.sources.parquet import read_table
from tillstar.sources.scratch import materialize, scratch_path

TOXICITY_THRESHOLD = 0.5
HELD_OUT_FOLDS = 5
MIX_CONFIG = MixConfig(
    weights=lambda sources: list(islice(cycle((5, 2, 1)), len(sources))),
    total_share=1.5,
    max_epochs=2,
)
SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
VOCABULARY_FILE = "word_bpe_49k.json"
QUERY_ID_STEP, NEIGHBOURS = 20, 20


def held_out() -> Column:
    """Return whether a document is in the 20% holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def train_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """Extend the English lexicon with terms in any language learned from the training split."""
    return toxicity.ENGLISH.extended(
        toxicity.learn_terms(docs, labels.filter(~held_out()))
    )


def load_word_vocabulary(spark: SparkSession, folder: str | None = None) -> Vocabulary:
    """Load the lowercase vocabulary with end-of-word markers. ``folder`` defaults to the local ``TOKENIZER_DIR``."""
    folder = folder or "file:" + os.path.abspath(os.environ["TOKENIZER_DIR"])
    return read_vocabulary(spark, f"{folder}/{VOCABULARY_FILE}")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1), predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.with_toxicity(
        docs, train_lexicon(docs, read_table(spark, folder, "labels"))
    )
    score = col("toxicity")
    predicted = (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        score.alias("score"),
        predicted,
        "toxic_hits",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and its source's target, for a mix 1.5 times the corpus size."""
    return mix_sources(read_table(spark, folder, "documents"), MIX_CONFIG).usage()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing every 50-byte substring found in an earlier document."""
    return with_repeats_removed(read_table(spark, folder, "documents")).select(
        *_removal_stats_columns()
    )


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics and remaining text after removing chunks found in an earlier document."""
    deduplicated = with_repeated_chunks_removed(read_table(spark, folder, "documents"))
    return deduplicated.select(
        *_removal_stats_columns(), "n_chunks", col("kept_text").alias("text")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 80% word-bigram similarity and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(shingle_words=2)
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages and read back each page's record, resolving revisit records to their original payload."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_dir)
    page_id = (
        try_element_at("headers", lit(PAGE_ID_HEADER.lower()))
        .cast("bigint")
        .alias("page_id")
    )
    metadata = struct(
        page_id,
        length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
    ).alias("own")
    records = materialize(
        read_archives(spark, archive_dir).select(
            "record_id", "record_type", "refers_to", metadata
        )
    )

    is_revisit = col("record_type") == "revisit"
    responses = (
        records.filter(~is_revisit)
        .select("record_id", "own")
        .toDF("refers_to", "held")
        .distinct()
    )
    resolved = join_where_needed(
        records, is_revisit, Lookup(responses, ["refers_to"]), spread_by=["record_id"]
    )
    payload_columns = [
        coalesce("held", "own")[name].alias(name)
        for name in ("payload_bytes", "payload_digest")
    ]
    return resolved.select(
        "own.page_id",
        *payload_columns,
        "record_type",
        col("held.page_id").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's URL verdict. A site ``rule`` overrides a spam ``pattern``, and the default is allow."""
    rules = build_rule_table(spark, SITE_RULES, priority=1).union(
        build_rule_table(spark, SPAM_RULES)
    )
    classified = with_url_verdicts(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    )
    rule = col("rule")
    is_site_rule = col("rule").isin(*SITE_RULES)
    verdict_columns = (
        when(is_site_rule, rule).alias("rule"),
        "verdict",
        when(~is_site_rule, rule).alias("pattern"),
    )
    return classified.select("page_id", "host", "path", *verdict_columns)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_word_vocabulary(spark)
    encoded = with_token_ids(
        read_table(spark, folder, "documents"), vocabulary, packed=True
    )
    return with_decoded_text(encoded, vocabulary).select(
        "doc_id",
        (length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding the vector itself."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return nearest_neighbours(build_index(embeddings), queries, NEIGHBOURS)


def _removal_stats_columns() -> list[Column]:
    return [
        col("doc_id"),
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        count_removed_bytes().alias("n_removed"),
        array_size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    ]
