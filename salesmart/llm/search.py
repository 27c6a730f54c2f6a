"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each
task searches one (shard, block) pair. A query's current k-th best score is a lower bound on its
final k-th best score and serves as the pruning threshold (``floor``). Within a shard, terms whose
upper bounds sum to less than the threshold are non-essential: no candidate can reach it on those
terms alone. Posting lists of essential terms are fully traversed; the others are only probed for
candidates that can still reach the threshold.

Shards are searched in rounds of increasing size, starting with a small pilot partition. After each
round, its matches are merged into the running top-k, which raises the thresholds. A round therefore
yields about ``k`` times the growth factor matches per query, regardless of its shard count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ordering import top_rows_per_group
from salesmart.scratch import materialize

SHARD_POSTINGS = 2**20
QUERY_BLOCKS_PER_SHARD = 4
PILOTS_PER_SHARD = 4

# Each round multiplies the total number of candidates searched by this factor.
ROUND_GROWTH_FACTOR = 16

_NO_SCORE_THRESHOLD = -(2**63)
_MATCH_SCHEMA = "query_id long, id long, score long"


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, 1-based ``rank``, ``id``, ``score``.

    Both inputs need an integer ``id`` and ``terms``, a map from integer terms to signed integer
    weights, such as quantized BM25 impacts or an embedding encoded by ``quantize_vector``. Inner
    products must fit in 64 bits. Ties are broken by the smaller id, and a candidate that shares no
    term with a query scores 0.

    Rows with a null id or null terms are dropped, and null weights are treated as 0. Duplicate ids
    are resolved by keeping the row whose terms and weights sort first. Other columns are ignored.
    """
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    num_pilots = _parts(candidates, shard_postings) * PILOTS_PER_SHARD
    num_blocks = _parts(queries, shard_postings / QUERY_BLOCKS_PER_SHARD)

    def search_round(query_side: DataFrame, pilot_ids: range) -> DataFrame:
        num_shards = math.ceil(len(pilot_ids) / PILOTS_PER_SHARD)
        candidate_side = candidates.filter(
            _hash_partition_id(num_pilots).between(pilot_ids[0], pilot_ids[-1])
        )
        query_side = _replicate_to_grid_cells(
            query_side, "block", num_blocks, "shard", num_shards
        )
        candidate_side = _replicate_to_grid_cells(
            candidate_side, "shard", num_shards, "block", num_blocks
        )
        return query_side.cogroup(candidate_side).applyInArrow(
            lambda block, shard: _search_cell(block, shard, k, skip_own_id),
            _MATCH_SCHEMA,
        )

    top_k = queries.limit(0).selectExpr(
        "id AS query_id", "id", "0L AS score", "0 AS place"
    )
    for pilot_ids in _plan_search_rounds(num_pilots):
        matches = search_round(
            _with_score_thresholds(queries, top_k, k), pilot_ids
        ).union(top_k.drop("place"))
        top_k = materialize(top_rows_per_group(matches, k, ["query_id"], "score", "id"))
    return top_k.select("query_id", F.col("place").alias("rank"), "id", "score")


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Map each index of a dense vector to ``floor(scale * x)``; null unless every x is finite."""
    vector = F.transform(vector, lambda x: x.cast("double"))
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    positions = F.transform(vector, lambda _, position: position)
    weights = F.transform(vector, lambda x: F.floor(x * scale))
    return F.when(all_finite, F.map_from_arrays(positions, weights))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    terms = F.map_filter(
        F.col("terms").cast("map<long, long>"), lambda _, weight: weight != 0
    )
    vector = F.struct(
        F.map_keys("terms").alias("terms"), F.map_values("terms").alias("weights")
    )
    df = df.select(F.col("id").cast("long"), terms.alias("terms"))
    deduplicated = df.groupBy("id").agg(
        F.min(F.when(F.isnotnull("terms"), vector)).alias("vector")
    )
    return materialize(deduplicated.dropna().select("id", "vector.*"))


def _parts(vectors: DataFrame, postings_per_partition: float) -> int:
    total_postings = vectors.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
    return max(1, math.ceil(total_postings / postings_per_partition))


def _plan_search_rounds(num_pilots: int) -> Iterator[range]:
    """Yield the range of pilot-sized candidate partitions to search in each round."""
    pilot_ids = range(1)
    while pilot_ids:
        yield pilot_ids
        pilot_ids = range(
            pilot_ids.stop, min(pilot_ids.stop * ROUND_GROWTH_FACTOR, num_pilots)
        )


def _with_score_thresholds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add the score (``floor``) and id (``floor_id``) of the k-th best match, the one to beat."""
    kth_match = top_k.filter(F.col("place") == k).select("query_id", "score", "id")
    queries = queries.join(kth_match.toDF("id", "floor", "floor_id"), "id", "left")
    defaults = {"floor": _NO_SCORE_THRESHOLD, "floor_id": 2**63 - 1}
    return queries.withColumns(
        {name: F.nvl(name, F.lit(value)) for name, value in defaults.items()}
    )


def _hash_partition_id(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def _replicate_to_grid_cells(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash-partition vectors along one grid axis, replicate along the other and group by cell."""
    partitioned = vectors.withColumn(partition_col, _hash_partition_id(num_partitions))
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    return partitioned.withColumn(replica_col, replica_id).groupBy("shard", "block")


@dataclass(frozen=True)
class Postings:
    """Posting list for one term in a shard.

    Frequent terms are stored densely: ``rows`` is None and ``weights`` has one entry per shard row.
    """

    rows: np.ndarray | None
    weights: np.ndarray
    least: int
    greatest: int

    @classmethod
    def of(cls, rows: np.ndarray, weights: np.ndarray, shard_size: int) -> "Postings":
        min_weight = min(int(weights.min()), 0)
        max_weight = max(int(weights.max()), 0)
        if 2 * len(rows) < shard_size:
            return cls(rows, weights, min_weight, max_weight)
        dense_weights = np.zeros(shard_size, np.int64)
        dense_weights[rows] = weights
        return cls(None, dense_weights, min_weight, max_weight)

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on this term's score contribution for the given query weight."""
        return query_weight * (self.greatest if query_weight > 0 else self.least)

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        scores[slice(None) if self.rows is None else self.rows] += (
            query_weight * self.weights
        )

    def probe(self, rows: np.ndarray) -> np.ndarray:
        if self.rows is None:
            return self.weights[rows]
        positions = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
        return np.where(self.rows[positions] == rows, self.weights[positions], 0)


class Shard:
    """An inverted index over one partition of the candidates."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["id"].to_numpy()
        term_lists = vectors["terms"].combine_chunks()
        rows = term_lists.value_parent_indices().to_numpy()
        terms = term_lists.flatten().to_numpy()
        weights = vectors["weights"].combine_chunks().flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        unique_terms, starts = np.unique(terms[order], return_index=True)
        self.postings = {
            term: Postings.of(rows[indices], weights[indices], len(self.ids))
            for term, indices in zip(
                unique_terms.tolist(), np.split(order, starts[1:]), strict=False
            )
        }

    def reaching(
        self, query: dict[int, int], floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of exactly those candidates that score at least ``floor``."""
        matched_terms = [
            (self.postings[t], weight)
            for t, weight in query.items()
            if t in self.postings
        ]
        pending = [
            (postings.bound(weight), postings, weight)
            for postings, weight in matched_terms
        ]
        pending.sort(key=lambda term: term[0])
        remaining_bound = sum(bound for bound, _, _ in pending)

        scores = np.zeros(len(self.ids), np.int64)
        while pending and remaining_bound >= floor:
            bound, postings, weight = pending.pop()
            postings.traverse(scores, weight)
            remaining_bound -= bound

        rows = np.flatnonzero(scores >= floor - remaining_bound)
        scores = scores[rows]
        while pending and len(rows):
            bound, postings, weight = pending.pop()
            scores += weight * postings.probe(rows)
            remaining_bound -= bound
            competitive = np.flatnonzero(scores >= floor - remaining_bound)
            rows = rows[competitive]
            scores = scores[competitive]
        return self.ids[rows], scores


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        shard = Shard(candidates)
        for query_id, query, floor, floor_id in _iter_queries(queries):
            ids, scores = shard.reaching(query, floor)
            is_eligible = (scores > floor) | (ids < floor_id)
            if skip_own_id:
                is_eligible &= ids != query_id
            ids = ids[is_eligible]
            scores = scores[is_eligible]
            if len(ids) > k:
                has_top_score = scores >= np.partition(scores, -k)[-k]
                ids = ids[has_top_score]
                scores = scores[has_top_score]
            top_k = np.lexsort((ids, -scores))[:k]
            matches.append(
                np.stack([np.full(len(top_k), query_id), ids[top_k], scores[top_k]])
            )
    return pa.table(list(np.hstack(matches)), names=["query_id", "id", "score"])


def _iter_queries(queries: pa.Table) -> Iterator[tuple[int, dict[int, int], int, int]]:
    columns = (
        queries[name].to_numpy()
        for name in ("id", "terms", "weights", "floor", "floor_id")
    )
    for query_id, terms, weights, floor, floor_id in zip(*columns, strict=True):
        query = dict(zip(terms.tolist(), weights.tolist(), strict=True))
        yield int(query_id), query, int(floor), int(floor_id)
