"""Streaming jobs that load the raw table, the fact table and the product dimension."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.id_sets import id_block, id_set, in_id_set
from salesmart.functions.measures import money_sum
from salesmart.functions.text import row_digest
from salesmart.operators.constraints import require_equal
from salesmart.operators.versions import deduplicate_by_precedence
from salesmart.plans.dimensions import PRODUCT
from salesmart.plans.fact import FACT_INPUT_COLUMNS, sale_lines, build_site_lookups
from salesmart.plans.ingest import good_sales, without_headers
from salesmart.schema.raw import (
    CSV_RECORDS,
    DISTINCT_SALES,
    FILE_PROGRESS,
    LOADED_SALES,
    QUARANTINE,
    RAW_SALES,
)
from salesmart.schema.warehouse import PRODUCT_VERSIONS, SALE_LINES
from salesmart.scratch import materialize
from salesmart.sources import Folder, Source, Target, open_folder, open_target
from salesmart.sources.csv_records import MONTH_DAY_YEAR, bad_records
from salesmart.streaming.runner import (
    AVAILABLE_NOW,
    StreamSource,
    TriggerConfig,
    deduplicate_stream,
    run_stream,
)

# The product table is compacted to one row per product after this many batches.
BATCHES_PER_MERGE = 20

_FILE_POSITION_COLUMNS = (
    "xxhash64(_metadata.file_path) AS file",
    "_metadata.row_index AS row",
)


def stream_load_csv(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    date_format: str = MONTH_DAY_YEAR,
) -> DataFrame:
    """Stream CSV records into the raw table, quarantining invalid ones. Returns totals per file."""
    target_folder = open_target(spark, target)

    def write_batch(records_df: DataFrame, label: str) -> None:
        data_df = without_headers(records_df)
        rejected_df = target_folder.append(
            QUARANTINE, bad_records(data_df, RAW_SALES, date_format), label
        )
        valid_df = target_folder.append(
            LOADED_SALES, good_sales(data_df, date_format), label
        )
        progress_df = (
            records_df.selectExpr("file_id", "0", "0", "NULL")
            .union(valid_df.selectExpr("file_id", "1", "0", "sale_total_price"))
            .union(rejected_df.selectExpr("file_id", "0", "1", "NULL"))
        )
        target_folder.append(
            FILE_PROGRESS,
            _aggregate_file_progress(progress_df.toDF(*FILE_PROGRESS.columns)),
            label,
        )

    target_folder.create(FILE_PROGRESS)
    run_stream(
        StreamSource(open_folder(spark, source), CSV_RECORDS),
        target_folder,
        "csv",
        write_batch,
        pace,
    )
    return _aggregate_file_progress(target_folder.read(FILE_PROGRESS))


def stream_drop_resent_rows(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate raw rows into ``distinct_sales``, regardless of how late a duplicate arrives.

    Only a row's digest and file position are shuffled and kept in state. The first occurrences
    are then read back from the batch's files by position.
    """
    source_folder = open_folder(spark, source)
    target_folder = open_target(spark, target)

    def deduplicate_digests(raw_df: DataFrame) -> DataFrame:
        digests_df = raw_df.select(
            row_digest(RAW_SALES.columns), *map(F.expr, _FILE_POSITION_COLUMNS)
        )
        # Emit each file's path in an extra row with a null position to avoid a file listing.
        paths_df = raw_df.filter("_metadata.row_index = 0").selectExpr(
            "binary(_metadata.file_path)"
        )
        combined_df = digests_df.toDF("digest", "file", "row").unionByName(
            paths_df.toDF("digest"), True
        )
        return deduplicate_stream(combined_df, "digest")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        path = F.when(F.isnull("row"), F.col("digest").cast("string")).alias("path")
        bitmaps_df = batch_df.groupBy(path, "file", id_block("row")).agg(
            id_set("row").alias("rows")
        )
        positions_df = materialize(bitmaps_df)
        # Safe to collect: the trigger config limits the number of files per batch.
        paths, expected_count = positions_df.agg(
            F.collect_list("path"), F.sum(F.bit_count("rows"))
        ).first()

        def validate_row_count(written_df: DataFrame) -> None:
            require_equal("first copies", written_df.count(), expected_count)

        if expected_count:
            raw_df = batch_df.sparkSession.read.schema(RAW_SALES.schema).parquet(
                *map(unquote, paths)
            )
            indexed_df = raw_df.selectExpr("*", *_FILE_POSITION_COLUMNS).select(
                "*", id_block("row")
            )
            distinct_df = indexed_df.join(positions_df, ["file", "block"]).filter(
                in_id_set("row", "rows")
            )
            target_folder.append(DISTINCT_SALES, distinct_df, label, validate_row_count)

    target_folder.create(DISTINCT_SALES)
    stream_source = StreamSource(source_folder, RAW_SALES, deduplicate_digests)
    run_stream(
        stream_source, target_folder, "distinct-sales", write_batch, pace, "update"
    )
    return target_folder.read(DISTINCT_SALES)


def stream_sales_fact(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append a fact row per incoming raw row, using the stores and suppliers known at startup."""
    source_folder = open_folder(spark, source)
    target_folder = open_target(spark, target)
    site_lookups = build_site_lookups(source_folder)

    def write_batch(raw_df: DataFrame, label: str) -> None:
        target_folder.append(SALE_LINES, sale_lines(raw_df, site_lookups), label)

    target_folder.create(SALE_LINES)
    stream_source = StreamSource(
        source_folder, RAW_SALES, lambda df: df.select(*FACT_INPUT_COLUMNS)
    )
    run_stream(stream_source, target_folder, "sale-lines", write_batch, pace)
    return target_folder.read(SALE_LINES)


def stream_dim_product(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per product, keeping the version whose name sorts last.

    Precedence does not depend on arrival order, so each batch is deduplicated independently and
    appended. The table is compacted periodically and when the job ends. While the job is running,
    read the table with ``read_current_products``.
    """
    target_folder = open_target(spark, target)

    def compact_if_needed(max_loads: int) -> None:
        if len(target_folder.current_loads(PRODUCT_VERSIONS)) > max_loads:
            target_folder.replace(
                PRODUCT_VERSIONS, read_current_products(target_folder), "merged"
            )

    def upsert_batch(versions_df: DataFrame, label: str) -> None:
        target_folder.append(
            PRODUCT_VERSIONS, _deduplicate_products(versions_df), label
        )
        compact_if_needed(BATCHES_PER_MERGE)

    def extract_products(raw_df: DataFrame) -> DataFrame:
        return PRODUCT.mentions(raw_df).select(*PRODUCT_VERSIONS.columns)

    stream_source = StreamSource(
        open_folder(spark, source), RAW_SALES, extract_products
    )
    run_stream(stream_source, target_folder, "products", upsert_batch, pace)
    target_folder.create(PRODUCT_VERSIONS)
    compact_if_needed(1)
    return target_folder.read(PRODUCT_VERSIONS)


def read_current_products(folder: Folder) -> DataFrame:
    """Read the table maintained by ``stream_dim_product``, deduplicated to one row per product."""
    return _deduplicate_products(folder.read(PRODUCT_VERSIONS))


def _deduplicate_products(versions_df: DataFrame) -> DataFrame:
    precedence = [
        column for column in PRODUCT.precedence if column in versions_df.columns
    ]
    return deduplicate_by_precedence(versions_df, PRODUCT.identity, precedence)


def _aggregate_file_progress(progress_df: DataFrame) -> DataFrame:
    return progress_df.groupBy("file_id").agg(
        F.sum("loaded_rows").alias("loaded_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
        money_sum("total_revenue").alias("total_revenue"),
    )
