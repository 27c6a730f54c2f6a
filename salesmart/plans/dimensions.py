"""Extract dimensions from the flat raw table and map between natural keys and ids.

Strings are always compared exactly: case, whitespace and Unicode form matter, and an empty string
is not null. Deduplication treats nulls as equal, but null join keys never match. A city or category
with a partially null key is therefore stored but never referenced.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import null_safe_anti_join, lookup
from salesmart.operators.ordering import with_row_number
from salesmart.operators.versions import deduplicate_by_precedence
from salesmart.schema import warehouse as schema
from salesmart.schema.table import Table
from salesmart.scratch import materialize, temporary_steps
from salesmart.session import run_concurrently
from salesmart.sources import Tables

LOCATION_COLUMNS = ("city_name", "country_name")


@dataclass(frozen=True, eq=False)
class Dimension:
    """The mapping from raw columns to a dimension's members.

    Each entry in ``origins`` maps member columns to raw columns, with names in place of foreign
    keys. ``identity`` is the natural key; its first column must be non-null, or any of its columns
    if ``any_part_names_it`` is set. The other columns are listed in order of precedence:
    deduplication keeps the version with the greatest values.
    """

    table: Table
    identity: tuple[str, ...]
    origins: tuple[Mapping[str, str], ...]
    any_part_names_it: bool = False

    @property
    def precedence(self) -> list[str]:
        return [column for column in self.origins[0] if column not in self.identity]

    def mentions(self, raw: DataFrame) -> DataFrame:
        """Extract one candidate member per raw row and origin that has a usable natural key."""
        structs_sql = ", ".join(
            f"struct({', '.join(f'{source} AS {column}' for column, source in origin.items())})"
            for origin in self.origins
        )
        key_cols = self.identity if self.any_part_names_it else self.identity[:1]
        return raw.selectExpr(f"inline(array({structs_sql}))").dropna(
            how="all", subset=list(key_cols)
        )

    def members(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate candidates, keeping the highest-precedence version of each member."""
        return deduplicate_by_precedence(candidates, self.identity, self.precedence)


def _map_prefixed_columns(prefix: str, *columns: str) -> dict[str, str]:
    return {column: f"{prefix}_{column}" for column in columns}


def _map_location_columns(prefix: str) -> dict[str, str]:
    return {"city_name": f"{prefix}_city", "country_name": f"{prefix}_country"}


COUNTRY = Dimension(
    schema.DIM_COUNTRY,
    ("country_name",),
    tuple(
        {"country_name": f"{p}_country"}
        for p in ("customer", "seller", "store", "supplier")
    ),
)
CITY = Dimension(
    schema.DIM_CITY,
    LOCATION_COLUMNS,
    (_map_location_columns("store"), _map_location_columns("supplier")),
)
PET_TYPE = Dimension(
    schema.DIM_PET_TYPE, ("pet_type_name",), ({"pet_type_name": "customer_pet_type"},)
)
CATEGORY = Dimension(
    schema.DIM_CATEGORY,
    ("product_category", "pet_category"),
    ({"product_category": "product_category", "pet_category": "pet_category"},),
    any_part_names_it=True,
)
CUSTOMER = Dimension(
    schema.DIM_CUSTOMER,
    ("customer_id",),
    (
        _map_prefixed_columns("sale", "customer_id")
        | _map_prefixed_columns(
            "customer", "email", "first_name", "last_name", "age", "postal_code"
        )
        | _map_prefixed_columns("customer", "pet_name", "pet_breed")
        | {"country_name": "customer_country", "pet_type_name": "customer_pet_type"},
    ),
)
SELLER = Dimension(
    schema.DIM_SELLER,
    ("seller_id",),
    (
        _map_prefixed_columns("sale", "seller_id")
        | _map_prefixed_columns(
            "seller", "email", "first_name", "last_name", "postal_code"
        )
        | {"country_name": "seller_country"},
    ),
)
PRODUCT = Dimension(
    schema.DIM_PRODUCT,
    ("product_id",),
    (
        _map_prefixed_columns("sale", "product_id")
        | _map_prefixed_columns(
            "product", "name", "price", "weight", "color", "size", "brand", "material"
        )
        | _map_prefixed_columns(
            "product", "description", "rating", "reviews", "release_date", "expiry_date"
        )
        | CATEGORY.origins[0],
    ),
)
STORE = Dimension(
    schema.DIM_STORE,
    ("name", *LOCATION_COLUMNS),
    (
        _map_location_columns("store")
        | _map_prefixed_columns("store", "name", "email", "location", "state", "phone"),
    ),
)
SUPPLIER = Dimension(
    schema.DIM_SUPPLIER,
    ("name", *LOCATION_COLUMNS),
    (
        _map_location_columns("supplier")
        | _map_prefixed_columns(
            "supplier", "name", "email", "contact", "phone", "address"
        ),
    ),
)

DIMENSIONS = {
    dimension.table: dimension
    for dimension in (
        COUNTRY,
        CITY,
        PET_TYPE,
        CATEGORY,
        CUSTOMER,
        SELLER,
        PRODUCT,
        STORE,
        SUPPLIER,
    )
}

# Stores and suppliers have no source id; their natural key is name and location.
SITE_DIMENSIONS = (STORE, SUPPLIER)


def build_id_index(warehouse: Tables, dimension: Dimension) -> DataFrame:
    """Return the smallest stored id and row count (``matches``) per fully non-null natural key.

    The index is unique on the natural key, so joins do not fan out on duplicate members.
    """
    table = dimension.table
    natural_key = list(dimension.identity)
    members = (
        warehouse.read_named(table).dropna(subset=natural_key).groupBy(natural_key)
    )
    return members.agg(F.min(table.id).alias(table.id), F.count("*").alias("matches"))


def all_members(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Return all deduplicated dimension members in ``raw``, with their ids."""
    return _assign_ids(dimension.members(dimension.mentions(raw)), dimension, last_id=0)


def find_new_members(
    raw: DataFrame, dimension: Dimension, warehouse: Tables, last_id: int = 0
) -> DataFrame:
    """Return the members in ``raw`` that are missing from the stored dimension, with their ids."""
    candidates = dimension.mentions(raw)
    existing = warehouse.read(dimension.table)
    if not set(dimension.identity) <= set(dimension.table.columns):
        existing = warehouse.read_named(dimension.table)
    if dimension in SITE_DIMENSIONS:
        candidates = nullify_incomplete_locations(candidates)
        existing = nullify_incomplete_locations(existing)
    new_members = null_safe_anti_join(
        dimension.members(candidates), existing, dimension.identity
    )
    return _assign_ids(new_members, dimension, last_id)


def resolve_foreign_keys(
    members: DataFrame, table: Table, warehouse: Tables
) -> DataFrame:
    """Replace parent natural keys with their stored ids and select the columns of ``table``."""
    for parent in map(DIMENSIONS.get, table.parents):
        parent_ids = warehouse.for_joining(
            parent.table, build_id_index(warehouse, parent).drop("matches")
        )
        members = lookup(members, parent_ids, *parent.identity)
    return members.select(*table.columns)


def write_dimensions(
    raw: DataFrame,
    warehouse: Tables,
    tables: Collection[Table],
    extract_members: Callable[[DataFrame, Dimension], DataFrame],
    write: Callable[[Table, DataFrame], object],
) -> None:
    """Extract members concurrently, then resolve foreign keys and write in dependency order.

    Foreign keys are resolved against the stored parents, so ids from an interrupted run stay valid.
    """
    spark = warehouse.spark

    def resolve_and_write(table: Table) -> None:
        write(table, resolve_foreign_keys(pending[table], table, warehouse))

    def get_members(table: Table) -> DataFrame:
        return extract_members(
            lookup_values if table in schema.LOOKUP_TABLES else raw, DIMENSIONS[table]
        )

    with temporary_steps(spark):
        lookup_dims = [
            DIMENSIONS[table] for table in tables if table in schema.LOOKUP_TABLES
        ]
        lookup_values = (
            _distinct_names(raw, lookup_dims) if len(lookup_dims) > 1 else raw
        )
        pending = dict(
            zip(tables, run_concurrently(spark, get_members, tables), strict=True)
        )
        while ready := [
            table for table in pending if pending.keys().isdisjoint(table.parents)
        ]:
            run_concurrently(spark, resolve_and_write, ready)
            for table in ready:
                del pending[table]


def _distinct_names(raw: DataFrame, lookup_dims: list[Dimension]) -> DataFrame:
    """Materialise the distinct source values of all lookup dimensions in one scan of ``raw``."""
    grouping_sets = sorted(
        {
            tuple(origin.values())
            for dimension in lookup_dims
            for origin in dimension.origins
        }
    )
    columns = sorted(
        {column for grouping_set in grouping_sets for column in grouping_set}
    )
    return materialize(raw.groupingSets(grouping_sets, *columns).count())


def _assign_ids(members: DataFrame, dimension: Dimension, last_id: int) -> DataFrame:
    """Assign surrogate keys where needed, in natural key order so that they are deterministic."""
    if not dimension.table.generated_key:
        return members
    return with_row_number(
        members, dimension.identity, dimension.table.id, after=last_id
    )


def nullify_incomplete_locations(sites: DataFrame) -> DataFrame:
    """Set both city and country to null if either is null, matching how sites are stored."""
    is_complete = F.col("city_name").isNotNull() & F.col("country_name").isNotNull()
    return sites.withColumns(
        {column: F.when(is_complete, F.col(column)) for column in LOCATION_COLUMNS}
    )
