"""Recursive pivot-based partitioning and per-region joins for the Jaccard similarity join.

Jaccard distance is a metric. Each set belongs to the Voronoi region of its nearest pivot. By the
triangle inequality, it can be within ``radius`` of a set in another region only if that region's
pivot is at most ``2 * radius`` farther away. Sets in this boundary window are replicated, so every
matching pair shares a region (Jacox and Samet, "Metric space similarity joins", 2008).

A *member* row holds a ``region``, a ``doc_id``, its ``n_shingles``, the number of ``copies`` it
represents and the ``earlier`` regions it also belongs to. A matching pair (a *link*) is counted
only in the first region it shares.

When link counts are not needed, a region that pivots cannot split gets a *core*: members already
known to be connected through pivots, which are never compared with each other.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.selection import split_by_possible_match
from salesmart.operators.lookup import skew_aware_lookup
from salesmart.operators.ordering import top_rows_per_group
from salesmart.operators.rows import union_all
from salesmart.scratch import materialize

NUM_PIVOTS = 8

# Accept a split only if it leaves at most this fraction of the region's pairs to compare.
SPLIT_RATIO_THRESHOLD = 0.9

# Keep expanding cores while each pass adds at least this fraction of the non-core members.
MIN_CORE_GROWTH = 0.2

# A member's load is its shingle count plus this overhead for its row of the overlap matrix.
MEMBER_LOAD_OVERHEAD = 1024

_MATRIX_COLUMNS = 2048
_MEMBER_COLUMNS = ("region", "earlier", "doc_id", "n_shingles", "copies")


def join_regions(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    leaf_size: int,
    task_load: int,
) -> DataFrame:
    """Return ``doc_id``, ``root`` and ``links`` for each linked member of each leaf region.

    ``sets`` holds the ``shingles`` of each ``doc_id``. ``root`` is the minimum id in the member's
    connected component within the region, and ``links`` counts the documents it first matches
    there. Individual pairs are never emitted from a task.
    """
    leaves = split_regions(members, sets, float(1 - threshold), leaf_size)
    return _join_tiles(_with_empty_cores(leaves), sets, threshold, task_load)


def connect_regions(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    leaf_size: int,
    task_load: int,
) -> DataFrame:
    """Return rows with the same connectivity as ``join_regions``, but undercounted ``links``.

    In exchange, the cost of a dense near-duplicate cluster is linear in its size, not quadratic.
    """
    leaves = split_regions(members, sets, float(1 - threshold), leaf_size)
    is_dense = (F.col("region_size") > leaf_size) & (F.col("region_load") > task_load)
    dense = leaves.filter(is_dense)
    non_dense = _with_empty_cores(leaves.filter(~is_dense))
    if dense.isEmpty():
        return _join_tiles(non_dense, sets, threshold, task_load)

    dense = materialize(
        _with_cores(materialize(_with_shingles(dense, sets)), threshold)
    )
    core_edges = dense.filter("in_core").select("doc_id", "core_root", F.lit(0))
    all_members = non_dense.unionByName(dense.drop("core_root"))
    return _join_tiles(all_members, sets, threshold, task_load).union(core_edges)


def explode_regions(df: DataFrame) -> DataFrame:
    """Explode the sorted ``regions`` into member rows, adding preceding regions to ``earlier``."""
    exploded = df.drop("region").select(
        "*", F.posexplode("regions").alias("place", "region")
    )
    earlier = F.concat("earlier", F.slice("regions", 1, F.col("place")))
    return exploded.withColumn("earlier", earlier).select(*_MEMBER_COLUMNS)


def split_regions(
    members: DataFrame, sets: DataFrame, radius: float, leaf_size: int
) -> DataFrame:
    """Split each region until it fits ``leaf_size`` or a split would replicate nearly all of it."""
    load = _total_load().alias("region_load")
    leaves = []
    while True:
        members = materialize(members)
        region_stats = members.groupBy("region").agg(
            F.count("*").alias("region_size"), load
        )
        members = materialize(
            _join_on_region(members, region_stats).filter("region_size > 1")
        )
        leaves.append(members.filter(F.col("region_size") <= leaf_size))
        oversized = members.filter(F.col("region_size") > leaf_size)
        if oversized.isEmpty():
            return union_all(leaves)

        oversized = materialize(_with_shingles(oversized, sets))
        assigned = materialize(_with_voronoi_regions(oversized, radius))
        sizes = (
            assigned.select("region", F.explode("regions"))
            .groupBy("region", "col")
            .count()
        )
        pair_counts = sizes.groupBy("region").agg(
            F.sum(F.pow("count", 2)).alias("pairs")
        )
        assigned = _join_on_region(assigned, pair_counts)
        should_split = F.col("pairs") <= SPLIT_RATIO_THRESHOLD * F.pow("region_size", 2)
        leaves.append(assigned.filter(~should_split).drop("regions", "pairs"))
        members = explode_regions(assigned.filter(should_split))


def _with_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    candidates, _ = split_by_possible_match(sets, members)
    return candidates.join(members.hint("shuffle_hash"), "doc_id")


def _with_voronoi_regions(members: DataFrame, radius: float) -> DataFrame:
    """Add ``regions``: earlier regions whose window contains the member, then the nearest pivot's.

    If two linked members have different nearest pivots, only one of them needs to be replicated.
    """

    def jaccard_distance(pivot: Column) -> Column:
        union_size = F.size(F.array_union("shingles", pivot["shingles"]))
        return 2 - (F.size("shingles") + F.size(pivot["shingles"])) / union_size

    joined = _join_on_region(members, _sample_pivots(members))
    joined = joined.withColumn("distances", F.transform("pivots", jaccard_distance))
    min_distance = F.array_min("distances")
    nearest_pos = F.array_position("distances", min_distance)
    # Add an epsilon so floating-point rounding never narrows the window.
    cutoff = min_distance + 2 * radius + 1e-9
    targets = F.filter(
        "pivots", lambda _, i: (i < nearest_pos) & (F.col("distances")[i] <= cutoff)
    )
    return joined.withColumn("regions", targets["draw"]).drop(
        "pivots", "distances", "shingles"
    )


def _sample_pivots(members: DataFrame, *seed: Column) -> DataFrame:
    """Sample pivots per region by hash, returning each pivot's hash (``draw``) and ``shingles``."""
    key = F.xxhash64("region", "doc_id", *seed).alias("draw")
    sampled = top_rows_per_group(
        members["region", "shingles", key], NUM_PIVOTS, ["region"], "draw"
    )
    pivots = F.sort_array(F.collect_list(F.struct("draw", "shingles"))).alias("pivots")
    return sampled.groupBy("region").agg(pivots)


def _with_cores(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``in_core``, and the ``core_size``, ``core_load`` and ``core_root`` of each region.

    A core is seeded with the members linked to the highest-degree pivot. It expands by sampling new
    pivots from the core and adding the non-core members linked to them.
    """

    def is_linked(pivot: Column) -> Column:
        union_size = F.size(F.array_union("shingles", pivot["shingles"])).cast("long")
        intersection_size = F.size("shingles") - union_size + F.size(pivot["shingles"])
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    pivots = materialize(_sample_pivots(members))
    linked_pivot = F.explode(F.filter("pivots", is_linked)["draw"]).alias("draw")
    links = (
        _join_on_region(members, pivots)
        .select("region", linked_pivot)
        .groupBy("region")
    )
    pivots = pivots.join(
        links.agg(F.mode("draw", deterministic=True).alias("best")), "region"
    )
    best_pivot = F.filter("pivots", lambda pivot: pivot["draw"] == F.col("best"))
    pivots = pivots.select("region", best_pivot.alias("pivots"))

    core_parts, non_core = [], members
    while True:
        flagged = _join_on_region(non_core, pivots).withColumn(
            "in_core", F.exists("pivots", is_linked)
        )
        flagged = materialize(flagged.drop("pivots"))
        core_parts.append(flagged.filter("in_core"))
        non_core = flagged.filter("NOT in_core")
        if (
            not MIN_CORE_GROWTH
            <= flagged.agg(F.avg(F.col("in_core").cast("int"))).first()[0]
            < 1
        ):
            break
        pivots = _sample_pivots(union_all(core_parts), F.lit(len(core_parts)))

    by_region = union_all(core_parts).groupBy("region")
    size = F.count("*").alias("core_size")
    root = F.min("doc_id").alias("core_root")
    members = union_all([*core_parts, non_core]).drop("shingles")
    return _join_on_region(
        members, by_region.agg(size, _total_load().alias("core_load"), root)
    )


def _with_empty_cores(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "*", "false AS in_core", "0L AS core_size", "0L AS core_load"
    )


def _total_load() -> Column:
    return F.sum(F.col("n_shingles") + MEMBER_LOAD_OVERHEAD)


def _join_on_region(members: DataFrame, per_region: DataFrame) -> DataFrame:
    return skew_aware_lookup(
        members, (materialize(per_region), ["region"]), deal_by="doc_id"
    )


def _join_tiles(
    members: DataFrame, sets: DataFrame, threshold: Fraction, task_load: int
) -> DataFrame:
    by_tile = _with_shingles(materialize(_tiled(members, task_load)), sets).groupBy(
        "region"
    )
    return by_tile.applyInArrow(
        lambda region: _exact_similarity_join(region, threshold),
        "doc_id long, root long, links long",
    )


def _tiled(members: DataFrame, task_load: int) -> DataFrame:
    """Hash-partition regions too large for one task into blocks, with one tile per block pair.

    Core blocks are numbered last and are never paired with each other.
    """

    def count_blocks(load_expr: str, size_expr: str) -> Column:
        return F.least(F.ceil(2 * F.expr(load_expr) / task_load), F.expr(size_expr))

    n_core = count_blocks("core_load", "core_size")
    n_non_core = F.greatest(
        count_blocks("region_load - core_load", "region_size - core_size"), 2 - n_core
    )
    in_core = F.col("in_core")
    id_hash = F.xxhash64("doc_id")
    block = F.when(in_core, n_non_core + F.pmod(id_hash, n_core)).otherwise(
        F.pmod(id_hash, n_non_core)
    )
    members = members.filter("core_size < region_size").withColumn("block", block)
    max_block = F.when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
    paired_blocks = F.array_remove(
        F.sequence(F.lit(0).cast("long"), max_block), F.col("block")
    )
    tiles = members.select("*", F.posexplode(paired_blocks).alias("place", "other"))

    tile_id = F.xxhash64(
        "region", F.least("block", "other"), F.greatest("block", "other")
    )
    # Count intra-block pairs only in the block's first tile.
    earlier_with_block = F.array_append(
        "earlier", F.xxhash64("region", "block", "block")
    )
    earlier = F.when(F.col("place") > 0, earlier_with_block).otherwise(F.col("earlier"))
    return tiles.withColumns({"region": tile_id, "earlier": earlier}).select(
        *_MEMBER_COLUMNS
    )


def _exact_similarity_join(region: pa.Table, threshold: Fraction) -> pa.Table:
    region = region.sort_by("doc_id")
    ids = region["doc_id"].to_numpy()
    copies = region["copies"].to_numpy()
    sets = region["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)

    intersection_sizes = _intersection_sizes(sets)
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    adjacency = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    np.fill_diagonal(adjacency, False)
    new_links = adjacency & (
        _intersection_sizes(region["earlier"].combine_chunks()) == 0
    )
    result = {
        "doc_id": ids,
        "root": ids[_component_roots(adjacency)],
        "links": new_links @ copies,
    }
    return pa.table(result).filter(adjacency.any(axis=1))


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) as an incidence matrix product."""
    set_ids = sets.value_parent_indices().to_numpy()
    _, first_idx, element_ids, counts = np.unique(
        sets.flatten().to_numpy(),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    is_shared = counts[element_ids] > 1
    # Order columns by first occurrence so adjacent columns mostly belong to the same few sets.
    _, columns = np.unique(first_idx[element_ids[is_shared]], return_inverse=True)
    order = np.argsort(columns)
    set_ids = set_ids[is_shared][order]
    columns = columns[order]

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    splits = np.flatnonzero(np.diff(columns // _MATRIX_COLUMNS)) + 1
    for chunk_ids, cols in zip(
        np.split(set_ids, splits), np.split(columns, splits), strict=True
    ):
        unique_ids, rows = np.unique(chunk_ids, return_inverse=True)
        incidence = np.zeros((len(unique_ids), _MATRIX_COLUMNS), np.float32)
        incidence[rows, cols % _MATRIX_COLUMNS] = 1
        overlaps[np.ix_(unique_ids, unique_ids)] += (incidence @ incidence.T).astype(
            np.int64
        )
    return overlaps


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
