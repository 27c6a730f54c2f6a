"""Tests for normalizing the raw sales table into a new snowflake schema."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from salesmart.errors import ConstraintViolationError, SchemaMismatchError
from salesmart.plans.normalize import normalize_snowflake, resume_stopped_normalize
from salesmart.schema.raw import RAW_SALES
from salesmart.schema.warehouse import (
    DIM_CATEGORY,
    DIM_CITY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    SALES_FACT,
    WAREHOUSE,
)
from salesmart.sources import open_source
from tests.support import (
    SimulatedCrash,
    CrashBeforeCommitFolder,
    assert_matches_sql,
    get_file_mtimes,
    collect_sorted_rows,
)

# Synthetic sales records for these tests.
SALES = [
    {"sale_customer_id": 1, "customer_email": None, "customer_age": 90},
    {"sale_customer_id": 1, "customer_email": "b@example.com", "customer_age": 20},
    {"sale_customer_id": 1, "customer_email": "b@example.com", "customer_age": 30},
    {"sale_customer_id": None, "customer_email": "nobody@example.com"},
    {
        "store_name": "Paws",
        "store_city": "Paris",
        "store_country": "France",
        "sale_quantity": 1,
    },
    {
        "store_name": "Paws",
        "store_city": "Paris",
        "store_country": "USA",
        "sale_quantity": 2,
    },
    {
        "store_name": "Paws",
        "store_city": "Paris",
        "store_country": None,
        "sale_quantity": 3,
    },
    {"sale_product_id": 7, "product_category": "Toy", "pet_category": None},
    {"sale_product_id": 8, "product_category": "Toy", "pet_category": "Cats"},
]


def test_normalize_applies_dimension_rules_and_is_idempotent(
    spark, source_of, tmp_path, target
):
    source = source_of(raw_sales=SALES)
    row_counts = collect_sorted_rows(normalize_snowflake(spark, source, target))
    assert dict(row_counts)["sales_fact"] == len(SALES)

    # Deduplication keeps the greatest email, breaks ties on other columns and drops null IDs.
    assert collect_sorted_rows(target.read(DIM_CUSTOMER), "customer_id", "age") == [
        (1, 30)
    ]
    # Locations and categories with a partially null natural key are stored but never referenced.
    assert collect_sorted_rows(target.read(DIM_CITY)) == [
        (1, "Paris", None),
        (2, "Paris", 1),
        (3, "Paris", 2),
    ]
    assert collect_sorted_rows(target.read(DIM_STORE), "store_id", "city_id") == [
        (1, None),
        (2, 2),
        (3, 3),
    ]
    store_sales_df = target.read(SALES_FACT).dropna(subset="quantity")
    assert collect_sorted_rows(store_sales_df, "quantity", "store_id") == [
        (1, 2),
        (2, 3),
        (3, None),
    ]
    assert collect_sorted_rows(target.read(DIM_CATEGORY)) == [
        (1, "Toy", None),
        (2, "Toy", "Cats"),
    ]
    assert collect_sorted_rows(
        target.read(DIM_PRODUCT), "product_id", "category_id"
    ) == [(7, None), (8, 2)]

    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_sorted_rows(normalize_snowflake(spark, source, target)) == row_counts
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_resume_after_repeated_crashes_matches_uninterrupted_run(
    spark, awkward, tmp_path, target
):
    for table in (DIM_CITY, DIM_STORE, SALES_FACT):
        with pytest.raises(SimulatedCrash):
            normalize_snowflake(
                spark, awkward, CrashBeforeCommitFolder(spark, tmp_path, table)
            )
        assert not target.exists(table)

    result_df = resume_stopped_normalize(spark, awkward, target)
    assert_matches_sql(result_df, resume_stopped_normalize, awkward)
    assert [len(target.loads(table)) for table in WAREHOUSE] == [1] * 10


def test_simulated_crash_recovery_leaves_one_uncommitted_load(
    spark, source_of, tmp_path
):
    resume_stopped_normalize(spark, source_of(raw_sales=SALES), tmp_path)
    uncommitted = [
        load for load in tmp_path.glob("*/load=*") if not (load / "_COMMITTED").exists()
    ]
    assert [load.parent.name for load in uncommitted] == ["dim_store"]


def test_task_retries_do_not_change_result(spark, awkward, cluster_like):
    @F.udf("bigint", useArrow=False)
    def fail_first_attempt(value):
        if value == 0 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return value

    raw_df = open_source(spark, awkward).read(RAW_SALES)
    source = {
        "raw_sales": raw_df.withColumn(
            "sale_product_id", fail_first_attempt("sale_product_id")
        )
    }
    assert_matches_sql(normalize_snowflake(spark, source), normalize_snowflake, awkward)


def test_fact_table_is_not_committed_on_foreign_key_violation(
    spark, source_of, tmp_path, target
):
    source = source_of(raw_sales=SALES)
    with pytest.raises(SimulatedCrash):
        normalize_snowflake(
            spark, source, CrashBeforeCommitFolder(spark, tmp_path, DIM_STORE)
        )
    empty_customers_df = target.read(DIM_CUSTOMER).limit(0)
    target.replace(DIM_CUSTOMER, empty_customers_df)

    with pytest.raises(
        ConstraintViolationError, match="dim_customer: 1 linked ids are missing"
    ):
        normalize_snowflake(spark, source, target)
    assert not target.exists(SALES_FACT)


def test_raw_schema_mismatch_raises_before_any_write(spark, awkward, tmp_path):
    raw_df = open_source(spark, awkward).read(RAW_SALES).drop("store_city")
    with pytest.raises(SchemaMismatchError, match="store_city is missing"):
        normalize_snowflake(spark, {"raw_sales": raw_df}, tmp_path)
    assert not get_file_mtimes(tmp_path)
