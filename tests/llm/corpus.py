"""Helpers that build small synthetic corpora for testing the training-data operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names of temporary columns that the operators use internally.
CONFLICTING_COLUMNS = (
    "bits count document findings found key listed owner place pool quality word _salt"
)


def documents(spark: SparkSession, texts: dict | list) -> DataFrame:
    """Build a DataFrame from an {id: text} dict, or from (id, text) pairs to allow duplicate IDs."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit(name) for name in [*CONFLICTING_COLUMNS.split(), "odd.name"]
    }
    return df.withColumns(extra_columns).withColumn(
        "a map", F.create_map(F.lit(1), F.lit(2))
    )


def kept_clashing_columns(row) -> bool:
    return all(row[name] == name for name in [*CONFLICTING_COLUMNS.split(), "odd.name"])


def words(rng: random.Random, count: int, vocabulary: int = 50_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.choice([0, 1, 1])] = words(
            rng, rng.choice([0, 1, 1])
        )
    return edited


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow", "ExistingRDD"))
