"""Test that operators that sample, number or salt rows are deterministic under task retries."""

import pytest

from salesmart.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.source_mix, queries.repeated_passages, queries.similar_document_groups],
)
def test_result_is_unaffected_by_executor_loss_and_partitioning(
    spark, sample, request, query
):
    baseline = sorted(query(spark, str(sample)).collect())
    request.getfixturevalue("cluster_like")
    request.getfixturevalue("losing_executors")
    assert sorted(query(spark, str(sample)).collect()) == baseline
