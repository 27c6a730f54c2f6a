"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

This is a metric-space join, see ``regions``. Unrelated texts are all at distance 1 from any random
pivot, so random pivots cannot partition a whole corpus: every window would contain all of it. The
initial pivots are therefore derived from shingles, in four steps that preserve every match:

1. Deduplicate identical sets, regardless of the number of copies.
2. Prune sets that have too many unshared shingles to match any other set.
3. Apply a prefix filter: two matching sets share one of the rarest shingles of each. The first set
   containing such a shingle is a pivot, and each set starts in the regions of its prefix's pivots.
4. Collapse *equivalent sets*, which have the same size and differ only in unshared shingles. They
   are equidistant from every other set, so one representative is enough. For example, a template
   filled in with a million serial numbers collapses to one set.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from salesmart.llm.regions import connect_regions, explode_regions, join_regions
from salesmart.llm.selection import deduplicate_by_id, keep_ids, exclude_ids
from salesmart.llm.tasks import apply_row_udf
from salesmart.llm.words import ngram_hashes, split_words, text_bytes, word_hashes
from salesmart.operators.components import connected_components
from salesmart.operators.lookup import lookup, skew_aware_lookup
from salesmart.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
LEAF_SIZE = 16
TASK_LOAD = 2**20

_LENGTH_BITS = 6


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    leaf_size: int = LEAF_SIZE,
    task_load: int = TASK_LOAD,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every document.

    Each document is represented by its set of ``shingle_words``-word n-grams, with A-Z lowercased;
    a shorter text is one shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the minimum id in the connected component. Regions with more
    than ``leaf_size`` sets are split, and a task joins about ``task_load`` shingles at a time;
    neither setting affects the result. If ``count_links`` is false, ``n_links`` is omitted and
    comparisons between texts already known to be connected can be skipped.

    A null or wordless text has an empty set and no links. Rows with a null id are dropped. Rows
    that share an id are treated as versions of one document, and the longest is used.
    """
    settings = shingle_words, threshold, leaf_size, task_load, count_links
    return materialize_with_cleanup(
        documents.sparkSession,
        lambda: _compute_groups(deduplicate_by_id(documents), *settings),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group, and all rows with a null id."""
    documents = deduplicate_by_id(documents)

    def find_duplicate_ids() -> DataFrame:
        groups = _compute_groups(documents, shingle_words, threshold, count_links=False)
        return groups.filter("component_id < doc_id").select("doc_id")

    return exclude_ids(
        documents, materialize_with_cleanup(documents.sparkSession, find_duplicate_ids)
    )


def _compute_groups(
    documents: DataFrame,
    width: int,
    similarity: float,
    leaf_size: int = LEAF_SIZE,
    task_load: int = TASK_LOAD,
    count_links: bool = True,
) -> DataFrame:
    if not 0 < similarity <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1: {similarity}")
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_bytes()
    )

    profiles = materialize(_build_set_profiles(texts, width, threshold))
    first_copy = F.min("doc_id").alias("first_copy")
    copies = F.count("*").alias("copies")
    duplicates = (
        profiles.filter("n_shingles > 0").groupBy("digest").agg(first_copy, copies)
    )
    duplicates = materialize(duplicates.filter("copies > 1"))
    labeled = skew_aware_lookup(
        profiles.drop("probes"), (duplicates, ["digest"]), deal_by="doc_id"
    )
    labeled = labeled.withColumn("first_copy", F.coalesce("first_copy", "doc_id")).drop(
        "digest"
    )
    labeled = materialize(labeled.fillna(1, "copies"))

    distinct = exclude_ids(profiles, labeled.filter("first_copy < doc_id"))
    candidates = materialize(
        _filter_candidates(labeled.filter("first_copy = doc_id"), distinct)
    )
    shingles = apply_row_udf(
        lambda text: _shingle_set(text, width), "array<long>", "text"
    )
    sets = materialize(
        keep_ids(texts, candidates).select("doc_id", shingles.alias("shingles"))
    )

    assigned = _group_equivalent_sets(
        materialize(_assign_initial_regions(candidates, sets, threshold))
    )
    representatives = assigned.filter("first_twin = doc_id").withColumn(
        "copies", F.col("twin_copies")
    )
    members = explode_regions(
        representatives.withColumn("earlier", F.array().cast("array<long>"))
    )
    join_fn = join_regions if count_links else connect_regions
    joined = materialize(join_fn(members, sets, threshold, leaf_size, task_load))
    linked = _propagate_to_equivalent_sets(
        assigned, _merge_region_components(joined), threshold
    )
    linked = materialize(linked.withColumnRenamed("doc_id", "first_copy"))
    groups = skew_aware_lookup(
        labeled, (linked, ["first_copy"]), deal_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "first_copy").alias("component_id"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def _shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct shingle hashes in a global order: longest first, as a proxy for rarity."""
    words = split_words(text)
    if not words:
        return np.empty(0, np.int64)
    width = min(width, len(words))
    offsets = np.cumsum([0, *map(len, words)])
    length_keys = np.maximum(
        2**_LENGTH_BITS - 1 - (offsets[width:] - offsets[:-width]), 0
    )
    hashes = ngram_hashes(word_hashes(words), width) >> np.uint64(_LENGTH_BITS)
    shingles = np.sort(
        length_keys.astype(np.uint64) << np.uint64(64 - _LENGTH_BITS) | hashes
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])].view(np.int64)


def _build_set_profiles(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each set's size, digest, prefix (``probes``) and maximum number of unshared probes.

    A set has at most ``max_missing`` shingles that a matching set lacks. If both prefixes have that
    many shingles plus n, the first n shingles that the sets share appear in both prefixes.
    """
    numerator, denominator = (1 - threshold).as_integer_ratio()

    def max_missing(size: int) -> int:
        return size * numerator // denominator

    def prefix_extension(size: int) -> int:
        return max_missing(size) // 2 + 1

    def build_profile(text: bytes) -> tuple:
        shingles = _shingle_set(text, width)
        size = len(shingles)
        probes = shingles[: max_missing(size) + prefix_extension(size)]
        min_overlap = size - max_missing(size)
        max_unshared = len(probes) - min(min_overlap, prefix_extension(min_overlap))
        return size, xxh3_128_digest(shingles.tobytes()), probes, max_unshared

    schema = "struct<n_shingles: long, digest: binary, probes: array<long>, own_allowed: long>"
    profiled = texts.select(
        "doc_id", apply_row_udf(build_profile, schema, "text").alias("profile")
    )
    return profiled.select("doc_id", "profile.*")


def _filter_candidates(documents: DataFrame, profiles: DataFrame) -> DataFrame:
    probes = profiles.select("doc_id", F.explode("probes").alias("probe")).groupBy(
        "probe"
    )
    unshared = probes.agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unshared = (
        unshared.filter("holders = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    counted = lookup(documents.filter("n_shingles > 0"), unshared, "doc_id")
    candidates = counted.filter(F.zeroifnull("own") <= F.col("own_allowed"))
    return candidates.select("doc_id", "n_shingles", "copies")


def _assign_initial_regions(
    documents: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each set to the ``regions`` of its rarest shingles, dropping sets with no region.

    ``n_shared`` and ``shared_digest`` describe the shingles that also occur in another set.
    """
    postings = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    doc_freq = F.count("*").alias("holders")
    pivot = F.min("doc_id").alias("pivot")
    shared = materialize(
        postings.groupBy("shingle").agg(doc_freq, pivot).filter("holders > 1")
    )
    joined = skew_aware_lookup(
        postings, (shared, ["shingle"]), deal_by="doc_id"
    ).filter("holders > 1")

    digest = F.bit_xor(F.xxhash64("shingle")).alias("digest")
    stats = joined.groupBy("doc_id", "holders", "pivot").agg(
        F.count("*").alias("count"), digest
    )
    stats = stats.join(documents, "doc_id")

    # Prefix filter: the rest of two sets' overlap is at least as frequent as its rarest shingle.
    by_freq_desc = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "pivot")
    stats = stats.withColumn("overlap", F.sum("count").over(by_freq_desc))
    in_prefix = (
        F.col("overlap") * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )
    assigned = stats.groupBy(*documents.columns).agg(
        F.sort_array(F.collect_set(F.when(in_prefix, F.col("pivot")))).alias("regions"),
        F.sum("count").alias("n_shared"),
        F.bit_xor("digest").alias("shared_digest"),
    )
    return assigned.filter(F.size("regions") > 0)


def _group_equivalent_sets(assigned: DataFrame) -> DataFrame:
    """Add each group's representative (``first_twin``) and total copy count (``twin_copies``)."""
    # The regions are determined by the shared shingles, and guard against digest collisions.
    group_keys = ["n_shingles", "n_shared", "shared_digest", "regions_digest"]
    assigned = assigned.withColumn("regions_digest", F.xxhash64("regions"))
    min_id = F.min("doc_id").alias("first_twin")
    copies = F.sum("copies").alias("twin_copies")
    groups = assigned.groupBy(group_keys).agg(
        min_id, copies, F.count("*").alias("twins")
    )
    groups = materialize(groups.filter("twins > 1").drop("twins"))
    assigned = skew_aware_lookup(assigned, (groups, group_keys), deal_by="doc_id")
    defaults = {"first_twin": "doc_id", "twin_copies": "copies"}
    assigned = assigned.withColumns(
        {name: F.coalesce(name, col) for name, col in defaults.items()}
    )
    return materialize(assigned.drop("shared_digest", "regions_digest"))


def _propagate_to_equivalent_sets(
    assigned: DataFrame, representatives: DataFrame, threshold: Fraction
) -> DataFrame:
    """Copy each representative's links to its group, adding in-group links that meet the threshold.

    Equivalent sets below the threshold share a component only if a third set connects them.
    """
    representatives = materialize(
        representatives.withColumnRenamed("doc_id", "first_twin")
    )
    union_size = 2 * F.col("n_shingles") - F.col("n_shared")
    is_similar = (
        F.col("n_shared") * threshold.denominator >= union_size * threshold.numerator
    )
    in_group_links = F.when(
        is_similar, F.col("twin_copies") - F.col("copies")
    ).otherwise(0)
    component = F.coalesce(
        "component_id", F.when(is_similar, F.col("first_twin")), "doc_id"
    )
    return skew_aware_lookup(
        assigned, (representatives, ["first_twin"]), deal_by="doc_id"
    ).select(
        "doc_id",
        (F.zeroifnull("links") + in_group_links).alias("links"),
        component.alias("component_id"),
    )


def _merge_region_components(joined: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``links`` and ``component_id``, merging components that share a set."""
    aggs = F.sort_array(F.collect_set("root")).alias("roots"), F.sum("links").alias(
        "links"
    )
    linked = joined.groupBy("doc_id").agg(*aggs).withColumn("root", F.col("roots")[0])
    linked = materialize(linked)

    merged = connected_components(
        linked.select("root", F.explode("roots").alias("other"))
    )
    min_ids = materialize(merged.groupBy("component").agg(F.min("node").alias("least")))
    merged = skew_aware_lookup(merged, (min_ids, ["component"]), deal_by="node")
    merged = materialize(merged.select(F.col("node").alias("root"), "least"))
    linked = skew_aware_lookup(linked, (merged, ["root"]), deal_by="doc_id")
    return linked.select(
        "doc_id", "links", F.coalesce("least", "root").alias("component_id")
    )
