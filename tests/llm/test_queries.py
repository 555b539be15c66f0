"""Test the output schema and row count of every corpus query on null-filled and empty tables."""

from __future__ import annotations

import pytest

from tests.llm.support import table, with_conflicting_columns
from tillstar.llm import queries

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
REMOVAL_STATS_SCHEMA = (
    "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
)
EXPECTED_SCHEMAS = {
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int,toxic_hits:bigint",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string",
    "repeated_passages": REMOVAL_STATS_SCHEMA,
    "repeated_chunks": f"{REMOVAL_STATS_SCHEMA},n_chunks:bigint,text:string",
    "near_duplicates": "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    "archived_pages": "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint",
    "url_verdicts": "page_id:bigint,host:string,path:string,rule:string,verdict:string,pattern:string",
    "token_round_trip": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "embedding_neighbours": "query_id:bigint,rank:int,vec_id:bigint,score:double",
}


@pytest.fixture(scope="module", params=[[0, 1, 1, None], []], ids=["nulls", "empty"])
def bare_tables(spark, tmp_path_factory, request):
    """Write the input tables and return their folder and ids. Extra columns conflict with every output column name."""
    folder = tmp_path_factory.mktemp("bare")
    output_columns = {
        column.partition(":")[0]
        for columns in EXPECTED_SCHEMAS.values()
        for column in columns.split(",")
    }
    for name, schema in TABLE_SCHEMAS.items():
        df = table(
            spark, [(key, *[None] * schema.count(",")) for key in request.param], schema
        )
        with_conflicting_columns(df, *output_columns - set(df.columns)).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder), request.param


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_returns_expected_schema_and_one_row_per_input_row(spark, bare_tables, name):
    folder, ids = bare_tables
    result = getattr(queries, name)(spark, folder)
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[name]}>"
    expected = [] if name == "embedding_neighbours" else ids
    assert sorted((row[0] for row in result.collect()), key=str) == expected
