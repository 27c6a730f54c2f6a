import random
from fractions import Fraction
from itertools import combinations

import pytest

from salesmart.llm import jaccard, regions
from salesmart.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    kept_clashing_columns,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, reference_connected_components

MEMBER_SCHEMA = (
    "region long, earlier array<long>, doc_id long, n_shingles long, copies long"
)


def brute_force_clusters(texts: dict, width: int, threshold: float) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
        shingles[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(set_a) + len(set_b) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return {
        doc_id: (len(shingles[doc_id]), min(clusters[doc_id]), degrees[doc_id])
        for doc_id in shingles
    }


def generate_near_duplicates(seed: int) -> dict:
    """Generate near-duplicate clusters, a chain of sliding windows, and short and edge-case texts."""
    rng = random.Random(seed)
    texts = [words(rng, rng.randrange(1, 9), vocabulary=3) for _ in range(60)]
    for _ in range(3):
        original = words(rng, 90)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(30)
        ]
    tokens = words(rng, 500)
    texts += [tokens[start : start + 100] for start in range(0, 400, 3)]
    texts = [" ".join(text) for text in texts] + [None, "", " \n", "É a", "é A", "é\ta"]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def groups(df) -> dict:
    return {row.doc_id: tuple(row[1:]) for row in df.collect()}


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (2, 1.0)])
def test_matches_brute_force(spark, width, threshold):
    texts = generate_near_duplicates(seed=width)
    result_df = near_duplicate_groups(documents(spark, texts), width, threshold)
    assert groups(result_df) == brute_force_clusters(texts, width, threshold)


def test_deep_splits_and_small_tiles_count_each_edge_once(spark, cluster_like):
    texts = generate_near_duplicates(seed=1)
    result_df = near_duplicate_groups(
        documents(spark, texts), 3, 0.9, leaf_size=4, task_load=8000
    )
    assert groups(result_df) == brute_force_clusters(texts, 3, 0.9)


def test_components_match_brute_force_without_edge_counts(spark):
    texts = generate_near_duplicates(seed=2)
    result_df = near_duplicate_groups(
        documents(spark, texts), task_load=8000, count_links=False
    )
    assert groups(result_df) == {
        doc_id: row[:2] for doc_id, row in brute_force_clusters(texts, 5, 0.8).items()
    }


def test_dense_cluster_is_connected_without_pairwise_comparison(spark, monkeypatch):
    # The second-to-last set matches only a few members of the dense cluster; the last matches none.
    dense_cluster = [
        [s for s in range(100) if s not in omitted]
        for omitted in combinations(range(60), 2)
    ]
    shingle_sets = [*dense_cluster, list(range(20, 100)), list(range(78))]
    shingles_df = make_df(
        spark, list(enumerate(shingle_sets)), "doc_id long, shingles array<long>"
    )
    members_df = make_df(
        spark,
        [(0, [], n, len(s), 1) for n, s in enumerate(shingle_sets)],
        MEMBER_SCHEMA,
    )
    tile_dfs, original_tiled = [], regions._tiled
    monkeypatch.setattr(
        regions,
        "_tiled",
        lambda *args: tile_dfs.append(original_tiled(*args)) or tile_dfs[0],
    )

    edges_df = regions.connect_regions(
        members_df, shingles_df, Fraction(81, 100), 16, task_load=20_000
    )
    assert reference_connected_components(
        range(len(shingle_sets)), edges_df["doc_id", "root"].collect()
    ) == {
        frozenset(range(len(shingle_sets) - 1)),
        frozenset([len(shingle_sets) - 1]),
    }
    assert tile_dfs[0].count() < 2 * len(shingle_sets)


def test_templated_documents_are_joined_once_and_keep_all_edges(spark, monkeypatch):
    def fill_template(template: list[str], slots: tuple, suffix: int) -> str:
        return " ".join(
            f"{w}-{suffix}" if n in slots else w for n, w in enumerate(template)
        )

    # Templates whose instances match directly, only transitively via a third text, or not at all.
    direct, transitive, isolated = (
        words(random.Random(seed), 100) for seed in range(3)
    )
    texts = [fill_template(direct, (10 + 10 * (n % 2),), n) for n in range(40)]
    texts += [
        fill_template(template, (10, 20), n)
        for template in (transitive, isolated)
        for n in range(20)
    ]
    texts += [*texts[:3], texts[45], texts[70], " ".join(direct)]
    texts += [" ".join(word for n, word in enumerate(transitive) if n not in (10, 20))]
    texts = dict(enumerate(random.Random(0).sample(texts, len(texts))))

    joined_doc_counts = []

    def join_regions_spy(members_df, *args):
        joined_doc_counts.append(members_df.select("doc_id").distinct().count())
        return regions.join_regions(members_df, *args)

    monkeypatch.setattr(jaccard, "join_regions", join_regions_spy)
    actual = groups(near_duplicate_groups(documents(spark, texts), 3, 0.9))
    assert actual == brute_force_clusters(texts, 3, 0.9)
    assert len({component for _, component, _ in actual.values()}) == 1 + 1 + 20
    assert joined_doc_counts == [6]


def test_pivot_split_of_wide_region_preserves_edges_across_boundaries(spark):
    shingles_df = spark.range(120).selectExpr(
        "id AS doc_id", "sequence(id, id + 99) AS shingles"
    )
    members_df = make_df(spark, [(0, [], n, 100, 1) for n in range(120)], MEMBER_SCHEMA)
    split_df = regions.split_regions(members_df, shingles_df, radius=0.04, leaf_size=30)
    region_sizes = dict(split_df.groupBy("region").count().collect())
    assert (
        len(region_sizes) > regions.NUM_PIVOTS / 2 and max(region_sizes.values()) <= 30
    )

    joined_df = regions.join_regions(
        members_df, shingles_df, Fraction(96, 100), leaf_size=30, task_load=10**6
    )
    degrees = dict(joined_df.groupBy("doc_id").sum("links").collect())
    assert degrees == {n: min(n, 2) + min(119 - n, 2) for n in range(120)}


def test_matches_at_exact_threshold_and_between_very_long_texts(spark):
    tokens = words(random.Random(0), 200_000)
    texts = {
        1: tokens[:12],
        2: tokens[:11],
        3: tokens[2:12],
        4: tokens,
        5: tokens[50:],
        6: ["a"] * 200_000,
    }
    docs_df = documents(
        spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}
    )
    actual = groups(near_duplicate_groups(docs_df, 3, 0.9))
    assert {doc_id: row[1] for doc_id, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
    }


def test_deduplicates_by_cluster_and_id_but_keeps_null_ids(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (4, "x"),
        (4, "y z"),
        (None, "a b"),
        (5, None),
    ]
    result_rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(result_rows) == 4 and all(map(kept_clashing_columns, result_rows))
    assert {row.doc_id: row.text for row in result_rows} == {
        2: "A  b",
        4: "y z",
        None: "a b",
        5: None,
    }


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(documents(spark, {}), threshold=0)
