"""Tests for generic operators against pure Python references, using large-scale query plans."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F
from salesmart.operators import cooccurrence
from salesmart.operators.components import connected_components
from salesmart.operators.cooccurrence import find_cooccurring_pairs
from salesmart.operators.fingerprint import fingerprint
from salesmart.operators.frequency import find_frequent_values
from salesmart.operators.lookup import (
    null_safe_anti_join,
    lookup,
    lookup_few,
    skew_aware_lookup,
)
from salesmart.operators.ordering import (
    with_preceding_max,
    with_row_number,
    rank_in_group,
    with_running_total,
)
from salesmart.operators.similarity import build_one_edit_edges
from salesmart.operators.versions import deduplicate_by_precedence
from salesmart.schema.table import Table, bigint, text
from tests.support import (
    reference_connected_components,
    sort_rows,
    is_within_one_edit,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def scores(spark):
    rng = random.Random(2)
    rows = [
        (key, rng.choice(["a", "a", "b", None]), rng.choice([None, 0, 0, -5, key % 17]))
        for key in rng.sample(range(-200, 200), 300)
    ]
    return sorted(rows), spark.createDataFrame(rows, "key int, team string, score int")


@pytest.mark.parametrize(
    "attach",
    [
        lookup,
        lookup_few,
        lambda df, lookup_df, join_key: skew_aware_lookup(df, (lookup_df, [join_key])),
    ],
)
def test_lookup_preserves_all_rows_and_does_not_match_null_keys(spark, attach):
    keys = [1] * 50 + [None] * 20 + [2, 3]
    df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (2, "two"), (None, "none")], "key int, name string"
    )
    expected = [(key, {1: "one", 2: "two"}.get(key)) for key in keys]
    assert collect_sorted_rows(attach(df, lookup_df, "key")) == sort_rows(expected)
    assert collect_sorted_rows(attach(df.filter("key > 3"), lookup_df, "key")) == []


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_aware_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(40_000).selectExpr("id", f"if(id % 4 = 0, id, {hot_key}) AS key")
    lookup_df = spark.range(40_000).selectExpr("id AS key", "-id AS value")
    joined_df = skew_aware_lookup(df, (lookup_df, ["key"]))
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 1.5 * 40_000 / len(partition_sizes)


def test_finds_frequent_values_across_partitions_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id < 6061 THEN -2 ELSE id END"
    df = spark.range(0, 400_000, numPartitions=8).filter("id < 300000")
    frequent_df = find_frequent_values(
        df, {"key": F.expr(value_expr)}, min_share=0.0075
    )
    counts = dict(collect_sorted_rows(frequent_df, "value", "rows_est"))
    assert counts == pytest.approx({-1: 3000, -2: 6000}, abs=0.002 * 300_000)


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", "b"), (None, None)], "x string, y string"
    )
    assert collect_sorted_rows(
        null_safe_anti_join(df, df.filter("y IS NULL"), ["x", "y"])
    ) == [("a", "b")]


def test_deduplicate_keeps_max_by_code_point_with_nulls_lowest(spark):
    rows = [(1, None, 9), (1, "", 1), (2, "\U0001f43e", 1), (2, "～", 9)]
    rows += [(3, "a", None), (3, "a", -1)]
    df = spark.createDataFrame(rows, "key int, email string, age int")
    deduplicated_df = deduplicate_by_precedence(df, ["key"], ["email", "age"])
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "", 1),
        (2, "\U0001f43e", 1),
        (3, "a", -1),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(scores):
    rows, df = scores
    numbered_df = with_row_number(df, ["key"], "number", after=2**40)
    assert collect_sorted_rows(numbered_df) == [
        (*row, number) for number, row in enumerate(rows, 2**40 + 1)
    ]


def test_running_total_and_preceding_max_span_range_partitions(scores):
    rows, df = scores
    values = [score for _, _, score in rows if score is not None]
    scored_df = df.dropna(subset="score")

    totals_df = with_running_total(scored_df, ["key"], "score", "total")
    assert collect_sorted_rows(totals_df, "place", "total") == list(
        enumerate(accumulate(values), 1)
    )
    maxima = collect_sorted_rows(
        with_preceding_max(scored_df, ["key"], "score", "record"), "key", "record"
    )
    assert [preceding_max for _, preceding_max in maxima] == [
        None,
        *accumulate(values[:-1], max),
    ]


def test_ties_share_a_rank_across_range_partitions(scores):
    rows, df = scores

    def compute_rank(team: str | None, score: int | None) -> int:
        team_scores = [
            other for _, group, other in rows if group == team and other is not None
        ]
        return 1 + sum(score is None or other > score for other in team_scores)

    ranked_df = rank_in_group(df, "team", "score", "key", "rank")
    assert collect_sorted_rows(ranked_df) == [
        (key, team, score, compute_rank(team, score)) for key, team, score in rows
    ]


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(200)]
    edges += [(1000, node) for node in range(1001, 1300)]
    edges += [(rng.randrange(-99, 0), rng.randrange(-199, -99)) for _ in range(120)]
    edges_df = spark.createDataFrame(
        [*edges, (5000, 5000), (5001, None)], "a bigint, b bigint"
    )

    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(nodes, edges)


def test_one_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    rng = random.Random(4)
    words = {
        "".join(rng.choices("ab\U0001f43e c", k=rng.randrange(7))) for _ in range(150)
    }
    rows = [(node, word, rng.choice("xy")) for node, word in enumerate(sorted(words))]
    df = spark.createDataFrame(rows, "node int, word string, scope string")

    edges = build_one_edit_edges(df, "node", "word", ["scope"]).collect()
    reference_edges = [
        (left[0], right[0])
        for left, right in combinations(rows, 2)
        if left[2] == right[2] and is_within_one_edit(left[1], right[1])
    ]
    assert reference_connected_components(
        range(len(rows)), edges
    ) == reference_connected_components(range(len(rows)), reference_edges)


def test_cooccurrence_counts_are_exact_with_skipped_and_tiled_baskets(
    spark, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_TILE", 7)
    rng = random.Random(5)
    basket_sizes = [100, 40, 40, 9] + [1, 2, 4] * 30
    baskets = [sorted(rng.sample(range(120), size)) for size in basket_sizes]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = spark.createDataFrame(
        [*rows, *rows[:30], (None, 1), (0, None)], "b int, i int"
    )

    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n > 1
    )
    count_columns = [f"baskets_{suffix}" for suffix in ("both", "a", "b", "all")]
    assert (
        collect_sorted_rows(
            find_cooccurring_pairs(df, ["b"], "i"), "item_a", "item_b", *count_columns
        )
        == expected
    )


def test_cooccurrence_avoids_self_join_of_single_large_basket(spark):
    large_basket_df = spark.range(300_000).selectExpr("0L AS b", "id AS i")
    df = large_basket_df.union(spark.range(5, 7).selectExpr("1L", "id"))
    assert collect_sorted_rows(
        find_cooccurring_pairs(df, ["b"], "i"), "item_a", "item_b"
    ) == [(5, 6)]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def fingerprint_rows(*rows: tuple) -> str:
        return fingerprint(spark.createDataFrame(rows, "x int, y int"))

    assert fingerprint_rows((1, None), (2, 3)) == fingerprint_rows((2, 3), (1, None))
    assert (
        len(
            {
                fingerprint_rows((1, None)),
                fingerprint_rows((None, 1)),
                fingerprint_rows((1, None), (1, None)),
                fingerprint_rows(),
            }
        )
        == 4
    )
