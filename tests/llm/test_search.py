import math
import random

import pyarrow as pa
import pytest

from salesmart.llm import search
from salesmart.llm.search import Postings, Shard, quantize_vector, find_top_matches
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df

VECTOR_SCHEMA = "id long, terms map<long, long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = [
            (
                -sum(weight * terms.get(term, 0) for term, weight in query.items()),
                candidate_id,
            )
            for candidate_id, terms in candidates.items()
            if candidate_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        rows += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in top_k
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    ("terms", "weights"), [(12, range(-2, 3)), (400, range(1, 50))]
)
def test_matches_brute_force_across_shards(spark, terms, weights):
    rng = random.Random(terms)
    vectors = {
        n: {t: rng.choice(weights) for t in rng.sample(range(terms), rng.randrange(13))}
        for n in range(-100, 500)
    }
    queries = {n: vectors[n] for n in range(-100, 500, 7)}
    queries_df, candidates_df = (
        make_df(spark, list(data.items()), VECTOR_SCHEMA) for data in (queries, vectors)
    )
    result_df = find_top_matches(
        queries_df, candidates_df, 5, skip_own_id=True, shard_postings=1000
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, vectors, 5
    )


@pytest.mark.parametrize("weights", [range(1, 10**6), [7]])
def test_merge_input_stays_small_with_many_shards_and_ties(spark, monkeypatch, weights):
    rng = random.Random(0)
    vectors = {n: {0: rng.choice(weights), 1: rng.choice(weights)} for n in range(4000)}
    queries = {n: vectors[n] for n in range(10)}
    merge_input_counts = []
    original_top_rows = search.top_rows_per_group

    def top_rows_spy(matches_df, *args):
        merge_input_counts.append(matches_df.count())
        return original_top_rows(matches_df, *args)

    monkeypatch.setattr(search, "top_rows_per_group", top_rows_spy)
    queries_df, candidates_df = (
        make_df(spark, list(data.items()), VECTOR_SCHEMA) for data in (queries, vectors)
    )
    result_df = find_top_matches(
        queries_df, candidates_df, 3, skip_own_id=True, shard_postings=60
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, vectors, 3
    )
    # Without pruning, the top 3 from each of the 200 shards would yield 600 matches per query.
    assert sum(merge_input_counts) < 200 * len(queries)


def test_non_essential_term_is_only_probed_for_competitive_candidates(monkeypatch):
    terms = [[1, 2] if n < 3 else [2] for n in range(100)]
    weights = [[10 * (n + 1), 1] if n < 3 else [1] for n in range(100)]
    shard = Shard(pa.table({"id": range(100), "terms": terms, "weights": weights}))
    probed, original_probe = [], Postings.probe
    monkeypatch.setattr(
        Postings, "probe", lambda *args: probed.extend(args[1]) or original_probe(*args)
    )
    ids, scores = shard.reaching({1: 1, 2: 1}, floor=21)
    assert (list(ids), list(scores), probed) == ([1, 2], [21, 31], [1, 2])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [0.5, -0.01]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (None, [1.0]),
        (4, None),
    ]
    rows += [(5, [1.0, None]), (6, [math.nan]), (7, [-math.inf])]
    embeddings_df = make_df(spark, rows, "id long, vector array<float>")
    vectors_df = with_conflicting_columns(
        embeddings_df.withColumn("terms", quantize_vector("vector", 64))
    )
    result_df = find_top_matches(vectors_df.filter("id = 1"), vectors_df, 20)
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 2048),
        (1, 2, 1, 1025),
        (1, 3, 3, 0),
    ]
