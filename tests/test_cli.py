"""Test running jobs from the command line."""

import json

import pytest

from salesmart.cli import main
from salesmart.jobs import JOBS
from salesmart.schema.marts import TIME_REVENUE_BY_YEAR
from salesmart.schema.table import Table, bigint
from salesmart.schema.warehouse import SALES_FACT
from tests.support import write_tables

SALES = [
    {
        "sale_id": n,
        "product_id": n,
        "quantity": n,
        "sale_date": "2024-01-01",
        "total_price": "1.25",
    }
    for n in (1, 2)
]


def test_every_job_is_listed_and_has_help_text(capsys):
    for argv in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            main(argv)
    stdout = capsys.readouterr().out
    assert all(f"salesmart {name}" in stdout for name in JOBS)


def test_sql_reads_only_current_table_version(spark, tmp_path, target, capsys):
    write_tables(tmp_path, {SALES_FACT: SALES})
    target.replace(SALES_FACT, target.read(SALES_FACT).filter("sale_id = 2"))
    query = "SELECT sum(quantity) * 111 AS sum FROM sales_fact"
    assert main(["query_tables", str(tmp_path), "--sql", query, "--quiet"]) == 0
    assert "|222|" in capsys.readouterr().out


def test_invalid_schema_logs_error_and_exits_with_status_one(spark, tmp_path, caplog):
    source = write_tables(tmp_path, {Table("raw_sales", (bigint("id"),)): []})
    assert main(["normalize_snowflake", str(source), "--quiet"]) == 1
    assert "raw_sales: customer_first_name is missing" in caplog.text
