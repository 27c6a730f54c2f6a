import random
from itertools import pairwise

import pytest

import corpus_pipeline
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.pseudonyms import SECRET_CONF_KEY
from salesmart.llm.queries import read_table
from salesmart.scratch import materialize
from tests.llm.corpus import kept_clashing_columns, with_conflicting_columns, words
from tests.llm.test_jaccard import brute_force_clusters
from tests.support import configured, make_df


def collect_stage_results(spark, docs_df, data_dir) -> list:
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(data_dir))))
    return results


@pytest.fixture(scope="module")
def stages(spark, sample):
    return collect_stage_results(
        spark, read_table(spark, str(sample), "documents"), sample
    )


def texts(df) -> dict:
    return dict(df.select("doc_id", "text").collect())


def test_filters_only_drop_rows_and_preserve_schema(stages):
    assert all(stage.dtypes == stages[0].dtypes for stage in stages[:-1])
    for before, after in pairwise(set(stage.collect()) for stage in stages[:4]):
        assert after < before and len(after) > 0.75 * len(before)


def test_deduplication_keeps_lowest_id_per_cluster(stages):
    clusters = brute_force_clusters(texts(stages[1]), 5, 0.8)
    assert set(texts(stages[2])) == {min_id for _, min_id, _ in clusters.values()}


def test_decontamination_drops_exactly_the_contaminated_documents(
    spark, sample, stages
):
    contamination_df = find_contamination(
        stages[2], read_table(spark, str(sample), "benchmark")
    )
    assert texts(stages[3]) == texts(contamination_df.filter("n_hit = 0"))


def test_pseudonymization_replaces_all_addresses_and_preserves_text_without_pii(stages):
    before, after = texts(stages[3]), texts(stages[4])
    assert (
        before.keys() == after.keys()
        and stages[4].filter("n_chars != length(text)").isEmpty()
    )
    assert any("example.com" in text for text in before.values())
    assert not any("example.com" in text for text in after.values())
    assert (
        texts(stages[3].filter("NOT text RLIKE '[0-9]|AKIA'")).items() <= after.items()
    )


def test_run_produces_mix_at_150_percent_of_corpus_size(spark, sample, stages):
    mix_rows = corpus_pipeline.run(spark, str(sample)).collect()
    corpus_words = sum(len(text.split()) for text in texts(stages[4]).values())
    assert sum(len(row.text.split()) for row in mix_rows) == pytest.approx(
        1.5 * corpus_words, rel=0.02
    )
    assert sorted(mix_rows) == sorted(stages[-1].collect())


def test_cli_requires_secret_and_persists_stage_outputs(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2:3])
    argv = [str(sample), f"{tmp_path}/mix", "--work", f"{tmp_path}/work"]
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    assert not list(tmp_path.iterdir())

    with configured(spark, {SECRET_CONF_KEY: "made up for the test"}):
        corpus_pipeline.main(argv)
    (stage_path,) = tmp_path.glob("work/*/1-decontamination/*")
    mix_texts = texts(spark.read.parquet(f"{tmp_path}/mix"))
    assert mix_texts and mix_texts == texts(spark.read.parquet(str(stage_path)))


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = make_df(spark, [(1, "a test item")], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    long_text = " ".join(words(random.Random(0), 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "x y"),
        (3, "x y"),
        (None, "z"),
        (4, long_text),
        (5, "A test item."),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = with_conflicting_columns(
        make_df(spark, [(*row, None, None, None) for row in rows], schema)
    )

    *_, cleaned_rows, mix_rows = (
        stage.collect() for stage in collect_stage_results(spark, docs_df, tmp_path)
    )
    assert len(cleaned_rows) == 3 and {row.doc_id for row in mix_rows} == {3, None, 4}
    assert all(map(kept_clashing_columns, mix_rows))
