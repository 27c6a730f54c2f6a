"""Test incremental loads and updates to an already populated warehouse or mart."""

import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from salesmart.plans.holding import append_sales_fact, release_held_sales
from salesmart.plans.mart_upkeep import overwrite_mart, refresh_monthly_mart
from salesmart.plans.warehouse_upkeep import merge_duplicate_stores, write_fact_by_month
from salesmart.schema.marts import PERIOD_AVG_CHECK
from salesmart.schema.raw import HELD_SALES
from salesmart.schema.warehouse import (
    DIM_CUSTOMER,
    DIM_SELLER,
    DIM_STORE,
    FACT_BY_MONTH,
    SALES_FACT,
)
from salesmart.sources import open_source
from tests.support import (
    SimulatedCrash,
    CrashBeforeCommitFolder,
    assert_matches_sql,
    get_file_mtimes,
    collect_sorted_rows,
    write_tables,
)

PARIS = {
    "dim_country": [{"country_id": 4, "country_name": "France"}],
    "dim_city": [{"city_id": 6, "city_name": "Paris", "country_id": 4}],
    "dim_store": [{"store_id": key, "name": "Paws", "city_id": 6} for key in (3, 8)],
}


def make_store_sale(store: str, city: str, quantity: int) -> dict:
    store_fields = {"store_name": store, "store_city": city, "store_country": "France"}
    return store_fields | {"sale_quantity": quantity}


def test_sale_ids_keep_increasing_after_empty_delivery(spark, source_of, target):
    for quantities in ([1, 1], [], [2]):
        raw_sales = [{"sale_quantity": quantity} for quantity in quantities]
        append_sales_fact(
            spark, source_of(raw_sales=raw_sales, sales_fact=[{"sale_id": 50}]), target
        )
    sales = collect_sorted_rows(target.read(SALES_FACT), "sale_id", "quantity")
    assert sales == [(50, None), (51, 1), (52, 1), (53, 2)]


def test_names_distinguish_identical_deliveries_without_label_collisions(
    spark, source_of, target
):
    source = source_of(raw_sales=[{"sale_quantity": 1}])
    for name in ("all", "july", "all"):
        mart_df = refresh_monthly_mart(spark, source, target, delivery=name)
    assert collect_sorted_rows(mart_df, "orders_cnt") == [(2,)]


def test_held_sales_are_loaded_exactly_once_despite_crashes(
    spark, source_of, tmp_path, target
):
    def add_customer(customer_id: int) -> None:
        write_tables(source, {DIM_CUSTOMER: [{"customer_id": customer_id}]})

    customer_ids = [None, 1, 2, 2, 3, 4]
    source = source_of(
        raw_sales=[
            {"sale_customer_id": customer_id, "product_color": "red"}
            for customer_id in customer_ids
        ]
    )
    target.create(SALES_FACT)
    add_customer(1)
    with pytest.raises(SimulatedCrash):
        append_sales_fact(
            spark, source, CrashBeforeCommitFolder(spark, tmp_path, SALES_FACT)
        )
    add_customer(2)
    for _ in range(2):
        statuses = collect_sorted_rows(
            append_sales_fact(spark, source, target), "customer_id", "status"
        )
        assert statuses == list(
            zip(customer_ids, ["loaded"] * 2 + ["held"] * 4, strict=True)
        )

    with pytest.raises(SimulatedCrash):
        release_held_sales(
            spark, source, CrashBeforeCommitFolder(spark, tmp_path, HELD_SALES)
        )
    add_customer(3)
    assert collect_sorted_rows(
        release_held_sales(spark, source, target), "customer_id"
    ) == [(2,), (2,)]
    assert collect_sorted_rows(
        release_held_sales(spark, source, target), "customer_id"
    ) == [(3,)]

    fact_df = target.read(SALES_FACT)
    assert collect_sorted_rows(fact_df, "customer_id") == [
        (customer_id,) for customer_id in customer_ids[:-1]
    ]
    assert fact_df.select("sale_id").distinct().count() == 5
    assert collect_sorted_rows(
        target.read(HELD_SALES), "sale_customer_id", "product_color"
    ) == [(4, "red")]


def test_delivery_during_interrupted_release_is_not_lost(
    spark, source_of, tmp_path, target
):
    append_sales_fact(spark, source_of(raw_sales=[{"sale_customer_id": 1}]), target)
    next_source = source_of(
        raw_sales=[{"sale_customer_id": 2}], dim_customer=[{"customer_id": 1}]
    )
    with pytest.raises(SimulatedCrash):
        release_held_sales(
            spark, next_source, CrashBeforeCommitFolder(spark, tmp_path, HELD_SALES)
        )
    append_sales_fact(spark, next_source, target)
    release_held_sales(spark, next_source, target)
    assert collect_sorted_rows(target.read(SALES_FACT), "customer_id") == [(1,)]
    assert collect_sorted_rows(target.read(HELD_SALES), "sale_customer_id") == [(2,)]


def test_in_place_store_merge_never_orphans_sales(spark, source_of):
    sales = [
        {"sale_id": n, "store_id": store_id}
        for n, store_id in enumerate([3, 8, 8, 99, None])
    ]
    root = source_of(sales_fact=sales, **PARIS)
    warehouse = open_source(spark, root)
    remapped_sales = [(0, 3), (1, 3), (2, 3), (3, 99), (4, None)]

    with pytest.raises(SimulatedCrash):
        merge_duplicate_stores(
            spark, root, CrashBeforeCommitFolder(spark, root, DIM_STORE)
        )
    assert (
        collect_sorted_rows(warehouse.read(SALES_FACT), "sale_id", "store_id")
        == remapped_sales
    )
    report_df = merge_duplicate_stores(spark, root, root)
    assert collect_sorted_rows(report_df, "store_id", "merged_rows", "orders_cnt") == [
        (3, 2, 3)
    ]
    assert (
        collect_sorted_rows(warehouse.read(SALES_FACT), "sale_id", "store_id")
        == remapped_sales
    )


def test_rewrites_only_open_month_partition(spark, source_of, target):
    sale_dates = [None, "2024-05-31", "2024-06-01"]
    source = source_of(
        sales_fact=[
            {"sale_id": n, "sale_date": sale_date}
            for n, sale_date in enumerate(sale_dates)
        ]
    )
    write_fact_by_month(spark, source, target)
    files_before = set(target.read(FACT_BY_MONTH).inputFiles())

    write_tables(
        source, {SALES_FACT: [{"sale_id": 9, "sale_date": datetime.date(2024, 6, 30)}]}
    )
    monthly_counts = collect_sorted_rows(
        write_fact_by_month(spark, source, target), "month", "orders_cnt"
    )
    assert monthly_counts == [(None, 1), (5, 1), (6, 2)]
    changed_files = files_before ^ set(target.read(FACT_BY_MONTH).inputFiles())
    assert changed_files and all("/month=6/" in path for path in changed_files)


def test_month_partitions_reflect_late_undated_new_and_deleted_sales(
    spark, source_of, target
):
    def write_and_verify(sale_dates: dict) -> dict:
        source = source_of(
            sales_fact=[
                {"sale_id": n, "sale_date": sale_date}
                for n, sale_date in sale_dates.items()
            ]
        )
        assert_matches_sql(
            write_fact_by_month(spark, source, target), write_fact_by_month, source
        )
        parquet_df = spark.read.parquet(target.plain_path(FACT_BY_MONTH))
        assert collect_sorted_rows(parquet_df, "sale_id") == [
            (n,) for n in sorted(sale_dates)
        ]
        return get_file_mtimes(
            Path(target.plain_path(FACT_BY_MONTH), "year=2024", "month=4")
        )

    sale_dates = {1: "2024-04-30", 2: "2024-05-31", 3: "2024-06-01"}
    april_mtimes = write_and_verify(sale_dates | {0: "2023-01-01"})
    sale_dates |= {4: "2024-05-01", 5: "2024-07-01", 6: "2024-08-01", 7: None}
    assert april_mtimes and write_and_verify(sale_dates) == april_mtimes


def test_monthly_mart_applies_each_delivery_exactly_once(spark, source_of, target):
    def refresh(sale_date: str, amount: str) -> list[tuple]:
        source = source_of(
            sales_fact=[{"sale_id": 1, "sale_date": "2024-05-01", "total_price": "10"}],
            raw_sales=[{"sale_date": sale_date, "sale_total_price": amount}],
        )
        mart_df = refresh_monthly_mart(spark, source, target)
        return collect_sorted_rows(
            mart_df, "month", "total_revenue", "avg_order_value", "refreshed"
        )

    for _ in range(2):
        assert refresh("2024-05-09", "5") == [(5, Decimal(15), 7.5, True)]
    assert refresh("2024-07-01", "1") == [
        (5, Decimal(15), 7.5, False),
        (7, Decimal(1), 1.0, True),
    ]


def test_mart_overwrite_is_idempotent_and_writes_sorted_files(spark, awkward, target):
    first_run_rows = collect_sorted_rows(overwrite_mart(spark, awkward, target))
    assert collect_sorted_rows(overwrite_mart(spark, awkward, target)) == first_run_rows
    assert (
        collect_sorted_rows(spark.read.parquet(target.plain_path(PERIOD_AVG_CHECK)))
        == first_run_rows
    )
    for path in target.read(PERIOD_AVG_CHECK).inputFiles():
        customer_ids = pq.read_table(path, partitioning=None)["customer_id"]
        assert customer_ids.drop_null().to_pylist() == sorted(
            customer_ids.drop_null().to_pylist()
        )
