"""Test record splitting and loading of synthetic CSV files on disk, including malformed ones."""

import gzip
import random

import pytest
from salesmart.schema.raw import CSV_RECORDS, RAW_SALES
from salesmart.sources import open_source
from tests.support import configured, get_query_plan, collect_sorted_rows

HEADER = ",".join(RAW_SALES.columns)
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "64",
    "spark.sql.files.openCostInBytes": "1",
}


def read_record_texts(spark, path) -> list[str]:
    rows = collect_sorted_rows(
        open_source(spark, path).read(CSV_RECORDS), "record_no", "csv_text"
    )
    assert [record_no for record_no, _ in rows] == list(range(len(rows)))
    return [text for _, text in rows]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_stay_intact_across_split_boundaries(
    spark, tmp_path, cluster_like, line_end
):
    rng = random.Random(1)

    def make_random_field() -> str:
        value = "".join(rng.choices('ab,"\n\r', k=rng.choice([0, 1, 3, 10, 150])))
        return '"' + value.replace('"', '""') + '"' if set(value) - set("ab") else value

    records = [",".join(make_random_field() for _ in range(3)) for _ in range(25)] + [
        "",
        "last",
    ]
    (tmp_path / "a.csv").write_bytes(line_end.join(records).encode())
    with configured(spark, SMALL_SPLITS):
        assert read_record_texts(spark, tmp_path / "a.csv") == records


def test_reader_recovers_after_unbalanced_quote(spark, tmp_path):
    lines = ['5" nail,x', '"a\nb",y', '"never closed', '"c",d', '"e\nf",z']
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    assert read_record_texts(spark, tmp_path / "a.csv") == [
        *lines[:2],
        "\n".join(lines[2:4]),
        lines[4],
    ]


def test_unterminated_quoted_field_is_chunked_without_data_loss(spark, tmp_path):
    text = "\n".join(['"never closed', *(f"line {number}" for number in range(100))])
    (tmp_path / "a.csv").write_text(text)
    with configured(spark, SMALL_SPLITS):
        chunks = read_record_texts(spark, tmp_path / "a.csv")
    assert "\n".join(chunks) == text
    assert max(map(len, chunks)) < 200


@pytest.mark.parametrize("split_size", ["8m", "17m"])
def test_record_spanning_multiple_splits_stays_intact(spark, tmp_path, split_size):
    records = ["first", 'a,"' + ("x" * 1023 + "\n") * 40 * 1024 + '"', "last"]
    (tmp_path / "a.csv").write_text("\n".join(records))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_size,
        "spark.sql.files.minPartitionNum": 1,
    }
    with configured(spark, split_conf):
        assert list(map(hash, read_record_texts(spark, tmp_path / "a.csv"))) == list(
            map(hash, records)
        )


def test_quote_state_is_tracked_per_file_across_batches(spark, tmp_path):
    files = {
        "a.csv": ["h", '"1\n2\n3\n4"', "x", '"cut', "off"],
        "b.csv": ["h", '"5\n6",y', "z"],
    }
    for name, records in files.items():
        (tmp_path / name).write_text("\n".join(records))
    single_task_conf = {"spark.sql.files.minPartitionNum": "1"}
    with configured(
        spark, single_task_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        actual = collect_sorted_rows(
            open_source(spark, tmp_path / "*.csv").read(CSV_RECORDS)
        )
    expected = [record for records in files.values() for record in enumerate(records)]
    assert sorted(row[1:] for row in actual) == sorted(expected)


def test_single_line_records_are_not_shuffled(spark, tmp_path, cluster_like):
    (tmp_path / "a.csv").write_text("a\nb\n")
    plan = get_query_plan(open_source(spark, tmp_path / "a.csv").read(CSV_RECORDS))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
