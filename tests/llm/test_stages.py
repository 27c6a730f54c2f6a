import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.llm.stages import resume_stages, run_stages
from salesmart.scratch import SHARED_FOLDER_SETTING, materialize
from tests.llm.corpus import documents
from tests.support import configured, get_file_mtimes


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    documents(spark, {1: "a", 2: "b"}).write.parquet(
        f"{tmp_path}/corpus/documents.parquet"
    )
    return f"{tmp_path}/corpus"


def make_append_stages(
    suffixes: str, on_start=lambda suffix: None, failing: str = ""
) -> list:
    """Build one stage per suffix that materializes its input and appends the suffix to each text."""

    def make_stage(suffix: str):
        def stage(spark, docs, folder):
            on_start(suffix)
            suffix_col = (
                F.raise_error("stopped") if suffix == failing else F.lit(suffix)
            )
            return materialize(docs).withColumn("text", F.concat("text", suffix_col))

        return stage

    return [(suffix, make_stage(suffix)) for suffix in suffixes]


def test_shared_folder_retains_only_latest_result(spark, corpus, tmp_path):
    def count_step_dirs() -> int:
        return len(list(tmp_path.glob("shared/*/step-*")))

    dir_counts = []
    input_mtimes = get_file_mtimes(tmp_path / "corpus")
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    shared_folder_conf = {SHARED_FOLDER_SETTING: f"{tmp_path}/shared"}
    with configured(spark, allow_core_confs), configured(spark, shared_folder_conf):
        result = run_stages(
            spark,
            make_append_stages("xyz", lambda _: dir_counts.append(count_step_dirs())),
            corpus,
        )
    assert dict(result.collect()) == {1: "axyz", 2: "bxyz"}
    assert [*dir_counts, count_step_dirs()] == [0, 1, 1, 1] and get_file_mtimes(
        tmp_path / "corpus"
    ) == input_mtimes


def test_failed_run_resumes_after_last_completed_stage(spark, corpus, tmp_path):
    work_dir, started = tmp_path / "work", []
    with pytest.raises(PySparkException, match="stopped"):
        resume_stages(
            spark, make_append_stages("xyz", failing="y"), corpus, str(work_dir)
        )
    (stage_dir,) = work_dir.glob("*/2-y")
    documents(spark, {1: "half written"}).write.parquet(f"{stage_dir}/attempt-0")
    mtimes_before = get_file_mtimes(work_dir)

    for _ in range(2):
        result = resume_stages(
            spark, make_append_stages("xyz", started.append), corpus, str(work_dir)
        )
        assert sorted(result.collect()) == [(1, "axyz"), (2, "bxyz")] and started == [
            "y",
            "z",
        ]
    assert mtimes_before.items() <= get_file_mtimes(work_dir).items()


def test_changed_stages_settings_or_inputs_trigger_full_rerun(spark, corpus, tmp_path):
    started = []

    def run(suffixes: str, settings: str) -> dict:
        stages = make_append_stages(suffixes, started.append)
        return dict(
            resume_stages(spark, stages, corpus, f"{tmp_path}/work", settings).collect()
        )

    assert run("xz", "one")[1] == "axz" and run("yz", "one") == run("yz", "another")
    documents(spark, {3: "c"}).write.mode("append").parquet(
        f"{corpus}/documents.parquet"
    )
    assert run("yz", "another") == {1: "ayz", 2: "byz", 3: "cyz"}
    assert "".join(started) == "xz" + 3 * "yz"


def test_handles_empty_stage_output(spark, corpus, tmp_path):
    stages = [
        ("none", lambda spark, docs, folder: docs.limit(0)),
        *make_append_stages("x"),
    ]
    result = resume_stages(spark, stages, corpus, f"{tmp_path}/work")
    assert result.columns == ["doc_id", "text"] and result.isEmpty()
