"""Tests for incremental loads of synthetic source data that changes between runs."""

import pytest
from salesmart.plans.holding import append_sales_fact
from salesmart.schema.raw import HELD_SALES, RAW_SALES
from salesmart.schema.warehouse import DIM_CITY, DIM_CUSTOMER, DIM_STORE, SALES_FACT
from tests.support import (
    SimulatedCrash,
    CrashBeforeCommitFolder,
    csv_record,
    collect_sorted_rows,
    write_tables,
)


def sale(store: str, city: str = "Lima", country: str = "Peru", **fields: str) -> str:
    store_fields = {"store_name": store, "store_city": city, "store_country": country}
    return csv_record(sale_total_price="1", **store_fields, **fields)


def test_held_sales_are_not_duplicated_when_raw_table_grows_after_crash(
    spark, source_of, tmp_path, target
):
    source = source_of(raw_sales=[{"sale_customer_id": 1}, {"sale_quantity": 1}])
    with pytest.raises(SimulatedCrash):
        append_sales_fact(
            spark,
            source,
            CrashBeforeCommitFolder(spark, tmp_path, SALES_FACT, "append"),
        )
    write_tables(source, {RAW_SALES: [{"sale_customer_id": 2}]})
    append_sales_fact(spark, source, target)
    assert collect_sorted_rows(target.read(HELD_SALES), "sale_customer_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(target.read(SALES_FACT), "quantity") == [(1,)]
