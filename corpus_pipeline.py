"""From raw documents to token ids for training: filter, deduplicate, mix and tokenise.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES is a directory containing ``documents.parquet`` and ``labels.parquet``. Each stage's output is written as Parquet
to the shared checkpoint directory and read back by the next, so losing an executor only recomputes part of one stage.

Every stage except the last returns the ``documents`` schema: extra columns are dropped and missing columns are null.
All stages accept empty tables, nulls in any column, duplicate rows and texts of any length.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, lit, when
from pyspark.sql.types import StructType

from tillstar.functions.columns import conform_to_schema
from tillstar.llm import queries
from tillstar.llm.mixing import mix_sources
from tillstar.llm.near_duplicates import drop_near_duplicates
from tillstar.llm.suffix_dedup import with_repeats_removed
from tillstar.llm.tokenization import with_token_ids
from tillstar.llm.toxicity import with_toxicity
from tillstar.session import start_session
from tillstar.sources.parquet import read_table
from tillstar.sources.scratch import materialize, temporary_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels. Null and empty texts are kept."""
    docs = _conform_to_documents_schema(docs)
    scored_df = with_toxicity(
        docs, queries.train_lexicon(docs, read_table(spark, sf_dir, "labels"))
    )
    return _conform_to_documents_schema(
        scored_df.filter(col("toxicity") < queries.TOXICITY_THRESHOLD)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Rows with no words or a null id are all kept."""
    return drop_near_duplicates(_conform_to_documents_schema(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages also found under a lower id and drop documents left empty. Null and empty input texts are kept."""
    deduped_df = with_repeats_removed(_conform_to_documents_schema(docs))
    is_unchanged = array_size("removed") == 0
    return _update_text(
        deduped_df.filter(is_unchanged | (col("kept_text") != "")),
        ~is_unchanged,
        col("kept_text"),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. A document keeps its id and appears once for each epoch that samples from it."""
    return _update_text(
        mix_sources(_conform_to_documents_schema(docs), queries.MIX_CONFIG).documents(),
        lit(True),
        col("text"),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and token count. The count is zero for null or empty text."""
    encoded_df = with_token_ids(
        _conform_to_documents_schema(docs), queries.load_word_vocabulary(spark)
    )
    n_tokens = array_size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "token_ids")


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, passing each stage's output to the next.

    Each intermediate table is deleted as soon as the next stage's output is written.
    """
    docs, (*intermediate_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        PIPELINE_STAGES,
    )
    with ExitStack() as cleanup_stack:
        for _, stage in intermediate_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    temporary_table(stage(spark, docs, sf_dir))
                )
        return materialize(final_stage(spark, docs, sf_dir))


def _conform_to_documents_schema(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, StructType.fromDDL(DOCUMENTS_SCHEMA))


def _update_text(df: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    new_values = {"text": new_text, "n_chars": length(new_text)}
    updates = {
        name: when(condition, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return _conform_to_documents_schema(df.withColumns(updates))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(start_session(), arguments.tables).write.parquet(arguments.output)
