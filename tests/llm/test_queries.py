import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from salesmart.expected_sql import expected_sql
from salesmart.llm import queries
from salesmart.llm.chat import format_conversations, audit_windows

TABLES = ("benchmark", "conversations", "documents", "embeddings", "labels", "pages")


def chat_summaries(spark, folder):
    return audit_windows(
        format_conversations(queries.read_table(spark, folder, "conversations"))
    )


@pytest.fixture(scope="module")
def empty_corpus(sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(sample / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.nearest_embeddings,
        queries.similar_document_groups,
    ],
)
def test_query_matches_reference_sql(spark, sample, query):
    conn = duckdb.connect()
    for name in TABLES:
        conn.read_parquet(str(sample / f"{name}.parquet")).create_view(name)
    expected = conn.sql(expected_sql(query) or expected_sql(query, partial=True))
    actual = query(spark, str(sample)).select(*expected.columns).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [
        chat_summaries,
        queries.repeated_passages,
        queries.nearest_embeddings,
        queries.page_main_texts,
        queries.declared_licenses,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, str(empty_corpus)).collect() == []
