"""Roll back incorrectly loaded files from a raw table and the snowflake schema built from it."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.lookup import skew_aware_lookup
from salesmart.operators.ordering import rank_in_group
from salesmart.operators.rows import union_all
from salesmart.plans.dimensions import (
    DIMENSIONS,
    SITE_DIMENSIONS,
    Dimension,
    nullify_incomplete_locations,
    resolve_foreign_keys,
)
from salesmart.plans.fact import (
    require_one_sale_per_raw_row,
    sale_lines,
    build_site_lookups,
)
from salesmart.plans.validation import require_finished_build, validate
from salesmart.schema.raw import LOADED_SALES
from salesmart.schema.table import Table
from salesmart.schema.warehouse import (
    DIMENSION_TABLES,
    SALES_FACT,
    SALE_LINES,
    WAREHOUSE,
)
from salesmart.scratch import materialize, temporary_steps
from salesmart.session import run_concurrently
from salesmart.sources import Folder, Frames, Source, open_folder

_LABEL_PREFIX = "withdrawn-"


def withdraw_files(
    spark: SparkSession, source: Source, file_ids: Collection[int]
) -> DataFrame:
    """Roll back the given files by removing their rows from a folder's raw and warehouse tables.

    Dimension members sourced from these files fall back to their highest-ranked remaining version,
    and all remaining rows keep their ids. If interrupted, rerun with the same files. Returns each
    table's ``rows_before``, ``rows_removed``, ``rows_changed`` and ``rows_after``.
    """
    folder = open_folder(spark, source)
    before = {table: folder.read(table) for table in WAREHOUSE}
    raw = folder.read(LOADED_SALES)
    is_withdrawn = F.coalesce(F.col("file_id").isin(list(file_ids)), F.lit(False))
    if count := raw.filter(is_withdrawn).count():
        label = f"{_LABEL_PREFIX}{count}-of-{folder.version(LOADED_SALES)}"
        with temporary_steps(spark):
            _withdraw(
                folder, raw.filter(is_withdrawn), raw.filter(~is_withdrawn), label
            )
    if (folder.latest_label(LOADED_SALES) or "").startswith(_LABEL_PREFIX):
        # Record the raw table version so that later runs process only rows added after it.
        folder.note(SALES_FACT, folder.version(LOADED_SALES))
    return union_all(
        _summarize_changes(table, df, folder.read(table))
        for table, df in before.items()
    )


def _withdraw(
    folder: Folder, withdrawn: DataFrame, remaining: DataFrame, label: str
) -> None:
    """Replace child tables before parents and the raw table last, so a failure orphans no rows."""
    require_finished_build(folder)

    def rebuild_table(table: Table) -> DataFrame:
        if folder.has_load(table, label):
            return folder.read(table)
        if table == SALES_FACT:
            return materialize(_remaining_sales(folder, withdrawn))
        members = _remaining_members(folder, DIMENSIONS[table], remaining)
        return materialize(resolve_foreign_keys(members, table, folder))

    tables = dict(
        zip(
            WAREHOUSE,
            run_concurrently(folder.spark, rebuild_table, WAREHOUSE),
            strict=True,
        )
    )
    require_one_sale_per_raw_row(tables[SALES_FACT], remaining)
    validate(
        Frames(folder.spark, {t.name: tables[t] for t in DIMENSION_TABLES}), tables
    )
    for table in reversed(WAREHOUSE):
        if not folder.has_load(table, label):
            folder.replace(table, tables[table], label)
    folder.replace(LOADED_SALES, remaining, label)


def _remaining_sales(folder: Folder, withdrawn: DataFrame) -> DataFrame:
    """Drop one matching fact row per withdrawn row, highest ``sale_id`` first among duplicates."""
    line = F.struct(*SALE_LINES.columns).alias("line")
    withdrawn_counts = materialize(
        sale_lines(withdrawn, build_site_lookups(folder)).groupBy(line).count()
    )
    sales = skew_aware_lookup(
        folder.read(SALES_FACT).select("*", line), (withdrawn_counts, ["line"])
    )
    sales = materialize(sales.drop("line"))
    matched = sales.filter("count IS NOT NULL").select("*", line)
    retained = rank_in_group(matched, "line", "sale_id", "sale_id", "place").filter(
        "place > count"
    )
    return (
        sales.filter("count IS NULL")
        .union(retained[sales.columns])
        .select(*SALES_FACT.columns)
    )


def _remaining_members(
    folder: Folder, dimension: Dimension, remaining: DataFrame
) -> DataFrame:
    members = dimension.members(dimension.mentions(remaining))
    if not dimension.table.generated_key:
        return members
    natural_key = F.struct(*dimension.identity).alias("identity")
    return members.select("*", natural_key).join(
        _stored_ids(folder, dimension), "identity"
    )


def _stored_ids(folder: Folder, dimension: Dimension) -> DataFrame:
    """Map each natural key (``identity``) in the raw table to its existing surrogate key.

    Sites with an incomplete location are stored without it. Their ids were assigned in location
    order, so they can be matched by row number.
    """
    table = dimension.table
    natural_key = F.struct(*dimension.identity).alias("identity")
    if dimension not in SITE_DIMENSIONS:
        return folder.read_named(table).select(natural_key, table.id)

    def rank_within_stored_key(sites: DataFrame, order_by: str) -> DataFrame:
        row_number = (
            F.row_number()
            .over(Window.partitionBy("shown").orderBy(order_by))
            .alias("turn")
        )
        return (
            nullify_incomplete_locations(sites)
            .select(natural_key.alias("shown"), order_by)
            .select("*", row_number)
        )

    raw_sites = (
        dimension.mentions(folder.read(LOADED_SALES))
        .select(*dimension.identity)
        .distinct()
    )
    stored_sites = rank_within_stored_key(folder.read_named(table), table.id)
    return rank_within_stored_key(raw_sites.select("*", natural_key), "identity").join(
        stored_sites, ["shown", "turn"]
    )


def _summarize_changes(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select(table.id, F.struct("*").alias("old"))
    new = after.select(table.id, F.struct("*").alias("new"))
    return old.join(new, table.id, "left").selectExpr(
        f"'{table.name}' AS table_name",
        "count(*) AS rows_before",
        "count_if(new IS NULL) AS rows_removed",
        "count_if(new <> old) AS rows_changed",
        "count(new) AS rows_after",
    )
