"""Connected components by iterative graph contraction.

Each iteration labels every node with a node at most two hops away, chosen by hash, and merges nodes
that share a label. The graph shrinks by a constant factor per iteration regardless of its ids, so a
chain takes a logarithmic number of iterations and a star takes one. Based on Bögeholz,
Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import skew_aware_lookup
from salesmart.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another in a two-column edge list.

    A component is identified by one of its nodes. Each iteration is written to the scratch folder.
    """
    remaining_edges = _distinct_edges(edges)
    label_history = []
    while not remaining_edges.isEmpty():
        labels = _contract_graph(remaining_edges, seed=len(label_history))
        label_history.append(labels)
        lookups = [
            (labels.toDF(endpoint, f"new_{endpoint}"), [endpoint])
            for endpoint in ("low", "high")
        ]
        remaining_edges = _distinct_edges(
            skew_aware_lookup(remaining_edges, *lookups).select("new_low", "new_high")
        )

    # Later iterations are smaller, so resolving labels in reverse order processes each row once.
    resolved = label_history.pop() if label_history else remaining_edges
    for labels in reversed(label_history):
        joined = skew_aware_lookup(labels, (resolved.toDF("label", "final"), ["label"]))
        resolved = materialize(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )
    return resolved.toDF("node", "component")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least(*edges.columns).alias("low"), F.greatest(*edges.columns).alias(
        "high"
    )
    return materialize(edges.select(*endpoints).filter("low < high").distinct())


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Follow min-hash neighbours for two hops and label each node with the lower-hashing of the two."""

    def hash_sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )

    symmetric_edges = edges.union(edges.select("high", "low")).toDF("node", "neighbour")
    min_neighbour = F.min(hash_sort_key("neighbour"))["node"].alias("first")
    one_hop = materialize(symmetric_edges.groupBy("node").agg(min_neighbour))
    two_hop = skew_aware_lookup(one_hop, (one_hop.toDF("first", "second"), ["first"]))
    label = F.least(hash_sort_key("first"), hash_sort_key("second"))["node"].alias(
        "label"
    )
    return materialize(two_hop.select("node", label))
