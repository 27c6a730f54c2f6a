"""Tests for folder-backed tables and materialized intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from salesmart import scratch
from salesmart.errors import ConstraintViolationError, SchemaMismatchError
from salesmart.operators.constraints import require_equal
from salesmart.schema.table import Table, bigint, integer, text
from salesmart.scratch import materialize, materialize_with_cleanup, temporary_steps
from salesmart.session import run_concurrently
from tests.support import (
    SimulatedCrash,
    CrashBeforeCommitFolder,
    get_file_mtimes,
    collect_sorted_rows,
    write_tables,
)

NUMBERS = Table("numbers", (bigint("id"),))


def ids(frame) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_rows(frame, "id")]


def test_append_keeps_existing_files_and_is_idempotent_per_label(
    spark, tmp_path, target
):
    write_tables(tmp_path, {NUMBERS: [{"id": 9}]})
    target.append(NUMBERS, spark.range(2), "july")
    assert ids(target.append(NUMBERS, spark.range(5), "july")) == [0, 1]
    target.append(NUMBERS, spark.range(1), "late-july")
    assert ids(target.read(NUMBERS)) == [0, 0, 1, 9]


def test_replace_accepts_dataframe_derived_from_same_table(spark, tmp_path, target):
    write_tables(tmp_path, {NUMBERS: [{"id": 9}]})
    target.append(NUMBERS, spark.range(2))
    target.replace(NUMBERS, target.read(NUMBERS).selectExpr("id + 1 AS id"))
    assert ids(target.read(NUMBERS)) == [1, 2, 10]


def test_read_ignores_uncommitted_writes(spark, tmp_path, target):
    def require_single_row(df) -> None:
        require_equal("rows", df.count(), 1)

    target.replace(NUMBERS, spark.range(1), check=require_single_row)
    with pytest.raises(SimulatedCrash):
        CrashBeforeCommitFolder(spark, tmp_path, NUMBERS).append(
            NUMBERS, spark.range(5), "july"
        )
    with pytest.raises(ConstraintViolationError):
        target.replace(NUMBERS, spark.range(5), check=require_single_row)
    assert ids(target.read(NUMBERS)) == [0]

    target.append(NUMBERS, spark.range(5, 6), "july")
    assert ids(target.read(NUMBERS)) == [0, 5]


def test_overwrite_writes_plain_parquet_and_rejects_schema_mismatch(
    spark, tmp_path, target
):
    for row_count in (5, 2):
        target.overwrite(NUMBERS, spark.range(row_count))
    assert ids(spark.read.parquet(f"{tmp_path}/numbers.parquet")) == [0, 1]

    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(SchemaMismatchError):
        target.overwrite(
            Table("numbers", (text("name"),)), spark.sql("SELECT 'a' AS name")
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_version_changes_only_when_files_change(spark, tmp_path, target):
    write_tables(tmp_path, {NUMBERS: [{"id": 9}]})
    initial_version = target.version(NUMBERS)
    assert target.version(NUMBERS) == initial_version
    target.append(NUMBERS, spark.range(1))
    assert target.version(NUMBERS) != initial_version


@pytest.mark.parametrize("label", ["*", "../elsewhere", "a.b"])
def test_append_rejects_label_with_path_or_glob_characters(spark, target, label):
    with pytest.raises(ValueError, match="a label holds only"):
        target.append(NUMBERS, spark.range(1), label)


def test_read_raises_on_schema_mismatch_or_missing_table(tmp_path, target):
    write_tables(tmp_path, {NUMBERS: []})
    with pytest.raises(
        SchemaMismatchError, match="id is bigint, not int; name is missing"
    ):
        target.read(Table("numbers", (integer("id"), text("name"))))
    with pytest.raises(FileNotFoundError, match="has no table others"):
        target.read(Table("others", NUMBERS.fields))


def location(frame) -> Path:
    return Path(urlparse(frame.inputFiles()[0]).path).parent


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    def build_result():
        intermediate_df = materialize(spark.range(2))
        intermediate_paths.append(location(intermediate_df))
        return intermediate_df.selectExpr("id + 1 AS id")

    intermediate_paths = []
    assert ids(materialize_with_cleanup(spark, build_result)) == [1, 2]
    assert not intermediate_paths[0].exists()


def test_temporary_steps_deletes_only_data_materialized_in_scope(spark):
    retained_path = location(materialize(spark.range(1)))
    with temporary_steps(spark):
        temp_paths = [
            *map(location, run_concurrently(spark, materialize, [spark.range(1)] * 2))
        ]
        assert all(path.exists() for path in temp_paths)
    assert not any(path.exists() for path in temp_paths)
    assert retained_path.exists()
    assert retained_path.is_relative_to(
        urlparse(scratch.get_checkpoint_dir(spark)).path
    )


def test_materialize_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "salesmart.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="a folder all executors share"):
        materialize(spark.range(1))
