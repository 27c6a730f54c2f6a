"""Exact co-occurrence counts for item pairs that share at least two baskets.

Enumerating every pair would let one huge basket dominate the job. Since a qualifying pair occurs at
least twice, each item can skip one basket and still generate all its pairs (prefix filtering, as in
Chaudhuri, Ganti and Kaushik, ICDE 2006). An item skips a large basket that is bigger than all its
other baskets combined, and only the candidates generated elsewhere are then looked up in it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import lookup, skew_aware_lookup
from salesmart.operators.rows import repartition_for_fanout
from salesmart.scratch import materialize

# Larger baskets are split into tiles of about this many items to spread the work across tasks.
ITEMS_PER_TILE = 250


def find_cooccurring_pairs(
    df: DataFrame, basket_keys: Sequence[str], item_column: str
) -> DataFrame:
    """Return one row per pair ``item_a < item_b`` that occurs in two or more baskets.

    ``baskets_both`` counts the baskets containing both items, ``baskets_a`` and ``baskets_b`` those
    containing each item, and ``baskets_all`` all baskets. Items are deduplicated within a basket,
    and rows with a null basket key or item are ignored.
    """
    basket_items = materialize(
        df.select(*basket_keys, F.col(item_column).alias("item")).dropna().distinct()
    )
    support = materialize(basket_items.groupBy("item").count())
    num_baskets = basket_items.select(*basket_keys).distinct().count()

    # An item that appears in only one basket cannot be part of a qualifying pair.
    frequent_items = materialize(
        skew_aware_lookup(basket_items, (support, ["item"])).filter("count > 1")
    )
    basket_sizes = frequent_items.groupBy(*basket_keys).agg(F.count("*").alias("size"))
    baskets = materialize(
        basket_sizes.filter("size > 1").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    with_basket_ids = skew_aware_lookup(frequent_items, (baskets, basket_keys))
    pruned_items = materialize(
        with_basket_ids.selectExpr("id AS basket", "size", "item").dropna()
    )

    lookups = [
        (support.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"])
        for side in "ab"
    ]
    pairs = skew_aware_lookup(materialize(_count_pairs(pruned_items)), *lookups)
    return pairs.withColumn("baskets_all", F.lit(num_baskets).cast("long"))


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    probe_items = skew_aware_lookup(
        basket_items, (_find_skipped_baskets(basket_items), ["item"])
    )
    partial_counts = _count_cooccurrences(
        probe_items.filter("NOT basket <=> skipped"), basket_items
    )
    candidates = partial_counts.filter("count > 1 OR skipped IS NOT NULL")
    large_basket_items = basket_items.filter(F.col("size") > ITEMS_PER_TILE)
    skipped_items = large_basket_items.selectExpr(
        "basket AS skipped", "item AS item_b", "1 AS missed"
    )
    return (
        lookup(candidates, skipped_items, "skipped", "item_b")
        .selectExpr(
            "least(item_a, item_b) AS item_a",
            "greatest(item_a, item_b) AS item_b",
            "count + coalesce(missed, 0) AS baskets_both",
        )
        .filter("baskets_both > 1")
    )


def _find_skipped_baskets(basket_items: DataFrame) -> DataFrame:
    has_dominant_basket = F.max("size") > F.greatest(
        F.sum("size") / 2, F.lit(ITEMS_PER_TILE)
    )
    skipped_baskets = basket_items.groupBy("item").agg(
        F.when(has_dominant_basket, F.max_by("basket", "size"))
    )
    return materialize(skipped_baskets.toDF("item", "skipped").dropna())


def _count_cooccurrences(probe_items: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Count the probed baskets in which each ``item_a`` occurs with an ``item_b`` sorting after it.

    Items are ordered by hash and each tile is a hash range, so a tile is joined only to itself and
    later tiles.
    """

    def hash_sort_key(column: str) -> Column:
        return F.struct(
            F.shiftrightunsigned(F.xxhash64(column), 33).alias("hash"), F.col(column)
        )

    num_tiles = F.ceil(F.col("size") / ITEMS_PER_TILE)
    tile_index = F.shiftright(hash_sort_key("item")["hash"] * num_tiles, 31)
    join_keys = ["basket", "tile_a", "tile_b"]

    target_tiles = F.explode(F.sequence(tile_index, num_tiles - 1))
    left_df = probe_items.select("basket", tile_index, target_tiles, "item", "skipped")
    right_df = (
        basket_items.groupBy("basket", tile_index.alias("tile_b"))
        .agg(F.collect_list("item").alias("partners"))
        .withColumn("tile_a", F.explode(F.sequence(F.lit(0), "tile_b")))
    )
    return (
        repartition_for_fanout(
            left_df.toDF(*join_keys, "item_a", "skipped"), *join_keys
        )
        .join(right_df.hint("merge"), join_keys)
        .withColumn("item_b", F.explode("partners"))
        .filter(hash_sort_key("item_a") < hash_sort_key("item_b"))
        .groupBy("item_a", "item_b", "skipped")
        .count()
    )
