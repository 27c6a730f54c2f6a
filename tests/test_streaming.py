"""Tests that streaming results are unaffected by batching, arrival order, crashes and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest
from salesmart.files import matching_paths
from salesmart.schema.raw import CSV_RECORDS, RAW_SALES
from salesmart.schema.warehouse import SALES_FACT, SALE_LINES
from salesmart.sources import Folder, folder
from salesmart.streaming import loading, marts, runner
from salesmart.streaming.runner import TriggerConfig
from tests.support import (
    SimulatedCrash,
    csv_file,
    csv_record,
    collect_sorted_rows,
    write_tables,
)

STREAMS = {
    loading.stream_load_csv: CSV_RECORDS,
    loading.stream_drop_resent_rows: RAW_SALES,
    loading.stream_sales_fact: RAW_SALES,
    loading.stream_dim_product: RAW_SALES,
    marts.stream_monthly_trends: RAW_SALES,
    marts.stream_top_products: SALES_FACT,
    marts.stream_customers_by_country: SALES_FACT,
}


class CrashAfterWriteFolder(Folder):
    """A sink that crashes right after its first write, forcing the micro-batch to be replayed."""

    def _commit(self, path: str) -> None:
        super()._commit(path)
        raise SimulatedCrash(path)

    def overwrite(self, table, df) -> None:
        super().overwrite(table, df)
        raise SimulatedCrash(table.name)


def test_stream_with_trigger_interval_runs_until_stopped(spark, source_of, target):
    source = source_of(raw_sales=[{"id": 1}])
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="100 milliseconds")
        future = pool.submit(
            loading.stream_drop_resent_rows, spark, source, target, trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            # Source files must appear atomically, so write elsewhere and hard-link into place.
            (new_file,) = (
                source_of(raw_sales=[{"id": 1}, {"id": 2}]) / "raw_sales.parquet"
            ).iterdir()
            (source / "raw_sales.parquet" / new_file.name).hardlink_to(new_file)
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "id") == [(1,), (2,)]


def test_running_stream_ingests_new_loads(spark, source_of, target, monkeypatch):
    monkeypatch.setattr(runner, "SECONDS_BETWEEN_LOOKS", 0.2)
    source = Folder(spark, str(source_of(raw_sales=[{"id": 1}])))

    def wait_for_rows(expected_count: int) -> None:
        deadline = time.monotonic() + 60
        while not (
            target.exists(SALE_LINES)
            and target.read(SALE_LINES).count() == expected_count
        ):
            assert time.monotonic() < deadline and not future.done()

    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="100 milliseconds")
        future = pool.submit(
            loading.stream_sales_fact, spark, source, target.root, trigger
        )
        try:
            wait_for_rows(1)
            source.append(RAW_SALES, source.read(RAW_SALES))
            wait_for_rows(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


@pytest.mark.parametrize(
    "job", [loading.stream_load_csv, loading.stream_drop_resent_rows]
)
def test_directory_listing_count_is_independent_of_batch_count(
    spark, source_of, monkeypatch, job
):
    def count_listings(num_batches: int) -> int:
        source = source_of()
        listing_spy = Mock(wraps=matching_paths)
        for n in range(num_batches):
            write_tables(
                source, {RAW_SALES: [{"id": n}], CSV_RECORDS: csv_file(n, csv_record())}
            )
        monkeypatch.setattr(folder, "matching_paths", listing_spy)
        job(spark, source, pace=TriggerConfig(files_per_batch=1))
        return listing_spy.call_count

    assert count_listings(1) == count_listings(3)
