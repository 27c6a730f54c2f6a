"""The snowflake schema: one fact table, five dimensions and four sub-dimensions."""

from dataclasses import replace

from salesmart.schema.table import (
    Table,
    bigint,
    date,
    decimal,
    integer,
    link,
    required,
    text,
)

DIM_COUNTRY = Table(
    "dim_country",
    (required(bigint("country_id")), required(text("country_name", 100))),
    key=("country_id",),
    generated_key=True,
    unique=("country_name",),
)

DIM_CITY = Table(
    "dim_city",
    (required(bigint("city_id")), required(text("city_name", 100)), link(DIM_COUNTRY)),
    key=("city_id",),
    generated_key=True,
    unique=("city_name", "country_id"),
)

DIM_PET_TYPE = Table(
    "dim_pet_type",
    (required(bigint("pet_type_id")), required(text("pet_type_name", 50))),
    key=("pet_type_id",),
    generated_key=True,
    unique=("pet_type_name",),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        required(bigint("customer_id")),
        text("first_name", 100),
        text("last_name", 100),
        integer("age"),
        text("email", 100),
        text("postal_code", 20),
        text("pet_name", 100),
        text("pet_breed", 100),
        link(DIM_COUNTRY),
        link(DIM_PET_TYPE),
    ),
    key=("customer_id",),
)

DIM_SELLER = Table(
    "dim_seller",
    (
        required(bigint("seller_id")),
        text("first_name", 100),
        text("last_name", 100),
        text("email", 100),
        text("postal_code", 20),
        link(DIM_COUNTRY),
    ),
    key=("seller_id",),
)

DIM_SUPPLIER = Table(
    "dim_supplier",
    (
        required(bigint("supplier_id")),
        text("name", 200),
        text("contact", 200),
        text("email", 100),
        text("phone", 50),
        text("address"),
        link(DIM_CITY),
    ),
    key=("supplier_id",),
    generated_key=True,
)

DIM_STORE = Table(
    "dim_store",
    (
        required(bigint("store_id")),
        text("name", 200),
        text("location", 200),
        text("state", 100),
        text("phone", 50),
        text("email", 100),
        link(DIM_CITY),
    ),
    key=("store_id",),
    generated_key=True,
)

DIM_CATEGORY = Table(
    "dim_category",
    (
        required(bigint("category_id")),
        text("product_category", 100),
        text("pet_category", 100),
    ),
    key=("category_id",),
    generated_key=True,
    unique=("product_category", "pet_category"),
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        required(bigint("product_id")),
        text("name", 200),
        link(DIM_CATEGORY),
        decimal("price", 10, 2),
        decimal("weight", 10, 2),
        text("color", 50),
        text("size", 50),
        text("brand", 100),
        text("material", 100),
        text("description"),
        decimal("rating", 3, 2),
        integer("reviews"),
        date("release_date"),
        date("expiry_date"),
    ),
    key=("product_id",),
)

SALES_FACT = Table(
    "sales_fact",
    (
        required(bigint("sale_id")),
        date("sale_date"),
        link(DIM_CUSTOMER),
        link(DIM_SELLER),
        link(DIM_SUPPLIER),
        link(DIM_STORE),
        link(DIM_PRODUCT),
        integer("quantity"),
        decimal("total_price", 10, 2),
    ),
    key=("sale_id",),
    generated_key=True,
)

# Lookup tables referenced by the other dimensions. They do not grow with sales volume.
LOOKUP_TABLES = (DIM_COUNTRY, DIM_PET_TYPE, DIM_CATEGORY, DIM_CITY)

# Dependency order: every table comes after the tables it references.
DIMENSION_TABLES = (
    *LOOKUP_TABLES,
    DIM_CUSTOMER,
    DIM_SELLER,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIM_STORE,
)
WAREHOUSE = (*DIMENSION_TABLES, SALES_FACT)

# A single row holding the maximum surrogate keys used in the fact table.
MAX_FACT_IDS = Table(
    "greatest_ids", (bigint("sale_id"), link(DIM_SUPPLIER), link(DIM_STORE))
)

# The fact table partitioned by year and month.
FACT_BY_MONTH = replace(
    SALES_FACT,
    name="sales_fact_by_month",
    fields=(*SALES_FACT.fields, integer("year"), integer("month")),
    partition_by=("year", "month"),
)

# The fact table without foreign key constraints, for databases that do not hold the dimensions.
STANDALONE_FACT = replace(
    SALES_FACT, fields=tuple(replace(field, parent=None) for field in SALES_FACT.fields)
)

# Tables written by streaming jobs: fact rows without a sale id, and products without a category.
SALE_LINES = Table(
    "sale_lines", tuple(f for f in SALES_FACT.fields if f.name != SALES_FACT.id)
)
PRODUCT_VERSIONS = Table(
    "product_versions", tuple(f for f in DIM_PRODUCT.fields if not f.parent)
)
