import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm.mixing import plan_mix, explode_copies, assign_weights_round_robin
from tests.llm.corpus import kept_clashing_columns, with_conflicting_columns
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_sources_meet_targets_and_excess_budget_is_redistributed(spark, cluster_like):
    sizes = {
        "large": 10_000,
        "middle": 2_500,
        "small": 500,
        None: 3_000,
        "unweighted": 4_000,
    }
    sources = [source for source, size in sizes.items() for _ in range(size // 5)]
    rows = [(n, "w " * (3 + 4 * (n % 2)), source) for n, source in enumerate(sources)]
    weights = {"large": 4, "middle": 1.5, "small": 5, None: 1}
    plan_rows = plan_mix(
        make_df(spark, rows, DOCUMENT_SCHEMA), weights, budget_share=1.5
    ).collect()

    # "middle" exceeds its cap only after receiving its share of the excess budget from "small".
    targets = {
        "large": 19_200,
        "middle": 5_000,
        "small": 1_000,
        None: 4_800,
        "unweighted": 0,
    }
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        epochs = target / sizes[source]
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 3.5
        assert {row.copies for row in source_rows} == {
            math.floor(epochs),
            math.ceil(epochs),
        }

    random.Random(0).shuffle(rows)
    rerun_df = plan_mix(
        make_df(spark, rows, DOCUMENT_SCHEMA).repartition(5), weights, budget_share=1.5
    )
    assert sorted(rerun_df.collect()) == sorted(plan_rows)


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(40_000).selectExpr("id AS doc_id", "'s' AS source")
    quality = 1 + 2 * (F.col("doc_id") % 2)
    plan_df = plan_mix(
        docs_df, {"s": 1}, budget_share=0.05, size=F.lit(1), quality=quality
    )
    counts = Counter(row.doc_id % 2 for row in explode_copies(plan_df).collect())
    assert counts.total() == 2_000 and counts[1] / counts[0] == pytest.approx(
        2.93, rel=0.15
    )


def test_assigns_weights_round_robin_by_code_point_with_nulls_last(spark):
    sources_df = make_df(
        spark, [(name,) for name in ["é", None, "b", "B", "b", "a"]], "source string"
    )
    weights = dict(assign_weights_round_robin(sources_df, [5, 2, 1]).collect())
    assert weights == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        *[(3, "x y", "a")] * 2,
        (None, "z " * 300_000, "a"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA)
    ).withColumn("size", F.lit("old"))
    plan_df = plan_mix(docs_df, {"a": 1, "b": 1}, budget_share=5, quality=F.lit(None))
    mix_rows = explode_copies(plan_df).collect()
    assert all(map(kept_clashing_columns, mix_rows))
    assert Counter((row.size, row.epoch) for row in mix_rows) == {
        (2, 0): 2,
        (2, 1): 2,
        (300_000, 0): 1,
        (300_000, 1): 1,
    }
