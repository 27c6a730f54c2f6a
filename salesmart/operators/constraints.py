"""Database-style constraint checks, implemented as aggregations over whole tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.errors import ConstraintViolationError
from salesmart.functions.id_sets import id_block, id_set
from salesmart.operators.rows import create_literal_df, union_all
from salesmart.schema.table import Table


def null_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the columns that are null in each row."""
    return F.concat_ws(",", *(F.when(F.isnull(column), column) for column in columns))


def length_report(df: DataFrame, table: Table) -> DataFrame:
    """Report the maximum observed length and violation count for each length-limited column."""
    column_stats = [
        f"struct('{field.name}' AS column_name, {field.max_length} AS max_allowed,"
        f" max(length(`{field.name}`)) AS longest,"
        f" count_if(length(`{field.name}`) > {field.max_length}) AS too_long_rows)"
        for field in table.fields
        if field.max_length
    ]
    return df.selectExpr(f"inline(array({', '.join(column_stats)}))")


def find_duplicate_keys(
    checks: Iterable[tuple[Table, DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return the duplicate key values for each ``(table, df, key_columns)`` check.

    Keys containing a null are ignored. All checks share one shuffle.
    """
    key_values = union_all(
        df.dropna(subset=list(key_columns)).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{', '.join(key_columns)}' AS key_columns",
            f"to_json(struct({', '.join(key_columns)})) AS key_value",
            f"{table.id} AS id",
        )
        for table, df, key_columns in checks
    )
    return (
        key_values.groupBy("table_name", "key_columns", "key_value")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("row_count"),
        )
        .filter("row_count > 1")
    )


def key_integrity_report(
    pk_tables: Mapping[Table, DataFrame], fk_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count ``repeated_ids`` and ``missing_ids`` for each table in ``pk_tables``.

    An id is missing if a row in ``fk_tables`` references it but the table does not contain it.
    All primary and foreign keys are checked in one aggregation over id bitmaps, without a join.
    """
    table_index = {table: index for index, table in enumerate(pk_tables)}
    key_dfs = [
        df.selectExpr(
            f"{table_index[table]} AS owner", f"{table.id} AS held", "NULL AS used"
        )
        for table, df in pk_tables.items()
    ]
    for table, df in fk_tables.items():
        if fk_structs := [
            f"struct({table_index[p]} AS owner, {p.id} AS used)" for p in table.parents
        ]:
            key_dfs.append(
                df.selectExpr(f"inline(array({', '.join(fk_structs)}))", "NULL AS held")
            )
    pk_bitmap = id_set("held")
    fk_bitmap = id_set("used")
    block_counts = (
        union_all(key_dfs)
        .groupBy("owner", id_block(F.coalesce("held", "used")))
        .agg(
            (F.count("held") - F.bit_count(pk_bitmap)).alias("repeated"),
            F.bit_count(fk_bitmap.bitwiseAND(F.bitwise_not(pk_bitmap))).alias(
                "missing"
            ),
        )
    )
    table_name = F.get(F.lit([table.name for table in pk_tables]), "owner").alias(
        "table_name"
    )
    return block_counts.groupBy(table_name).agg(
        F.sum("repeated").alias("repeated_ids"), F.sum("missing").alias("missing_ids")
    )


def foreign_key_report(
    children: Mapping[Table, DataFrame], parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count nulls, orphan rows and unreferenced parents for every foreign key of ``children``.

    Instead of one join per foreign key, child and parent ids are counted in a single aggregation,
    so each table is read once per role and a hot key is reduced to one row per task.
    """
    foreign_keys = [(child, parent) for child in children for parent in child.parents]

    def unpivot_keys(df: DataFrame, fk_indices: list[int], is_child: bool) -> DataFrame:
        structs_sql = ", ".join(
            f"struct({i} AS link, {foreign_keys[i][1].id} AS id)" for i in fk_indices
        )
        return df.selectExpr(f"inline(array({structs_sql}))", f"{is_child} AS is_child")

    key_dfs = []
    for role, frames in enumerate((children, parents)):
        for table, df in frames.items():
            if fk_indices := [
                i for i, tables in enumerate(foreign_keys) if tables[role] == table
            ]:
                key_dfs.append(unpivot_keys(df, fk_indices, is_child=role == 0))
    id_counts = (
        union_all(key_dfs)
        .groupBy("link", "id")
        .agg(
            F.count_if("is_child").alias("uses"),
            F.bool_and("is_child").alias("unknown"),
        )
    )
    fk_counts = id_counts.groupBy("link").agg(
        F.expr("sum(uses) AS row_count"),
        F.expr("sum(uses) FILTER (WHERE id IS NULL) AS null_rows"),
        F.expr("sum(uses) FILTER (WHERE id IS NOT NULL AND unknown) AS orphan_rows"),
        F.expr("count_if(uses = 0) AS unused_parents"),
    )
    fk_names = create_literal_df(
        fk_counts.sparkSession,
        [
            (index, child.name, parent.id)
            for index, (child, parent) in enumerate(foreign_keys)
        ],
        "link int, table_name string, column_name string",
    )
    return fk_names.join(fk_counts, "link", "left").drop("link").fillna(0)


def require_equal(description: str, actual: object, expected: object) -> None:
    """Raise ``ConstraintViolationError`` if two control totals differ."""
    if actual != expected:
        raise ConstraintViolationError(
            f"{description}: found {actual}, expected {expected}"
        )
