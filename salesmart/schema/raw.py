"""Raw layer schemas: incoming CSV records and the flat sales table they are parsed into."""

from salesmart.schema.table import (
    Table,
    bigint,
    date,
    decimal,
    integer,
    money,
    optional,
    text,
)

# The export format: 50 columns in file order, with maximum lengths for string columns.
RAW_SALES = Table(
    "raw_sales",
    (
        bigint("id"),
        text("customer_first_name", 100),
        text("customer_last_name", 100),
        integer("customer_age"),
        text("customer_email", 100),
        text("customer_country", 100),
        text("customer_postal_code", 20),
        text("customer_pet_type", 50),
        text("customer_pet_name", 100),
        text("customer_pet_breed", 100),
        text("seller_first_name", 100),
        text("seller_last_name", 100),
        text("seller_email", 100),
        text("seller_country", 100),
        text("seller_postal_code", 20),
        text("product_name", 200),
        text("product_category", 100),
        decimal("product_price", 10, 2),
        integer("product_quantity"),
        date("sale_date"),
        bigint("sale_customer_id"),
        bigint("sale_seller_id"),
        bigint("sale_product_id"),
        integer("sale_quantity"),
        decimal("sale_total_price", 10, 2),
        text("store_name", 200),
        text("store_location", 200),
        text("store_city", 100),
        text("store_state", 100),
        text("store_country", 100),
        text("store_phone", 50),
        text("store_email", 100),
        text("pet_category", 100),
        decimal("product_weight", 10, 2),
        text("product_color", 50),
        text("product_size", 50),
        text("product_brand", 100),
        text("product_material", 100),
        text("product_description"),
        decimal("product_rating", 3, 2),
        integer("product_reviews"),
        date("product_release_date"),
        date("product_expiry_date"),
        text("supplier_name", 200),
        text("supplier_contact", 200),
        text("supplier_email", 100),
        text("supplier_phone", 50),
        text("supplier_address"),
        text("supplier_city", 100),
        text("supplier_country", 100),
    ),
)

_LINEAGE_FIELDS = (bigint("file_id"), bigint("record_no"))
_ERROR_FIELDS = (text("reason"), text("column_name"))

# Unparsed text of the export files, one row per record. Record 0 of each file is the header.
CSV_RECORDS = Table("raw_sales_csv", (*_LINEAGE_FIELDS, text("csv_text")))

# The last seen version of each input file. The path is null unless it came from a file system.
FILE_NAMES = Table("file_names", (bigint("file_id"), text("path"), text("version")))

# Previously loaded files for which the latest run detected a version change.
CHANGED_FILES = Table("changed_files", FILE_NAMES.fields)

# The raw table as written by the CSV loaders, with lineage columns identifying the source record.
LOADED_SALES = Table(
    RAW_SALES.name, (*RAW_SALES.fields, *map(optional, _LINEAGE_FIELDS))
)

QUARANTINE = Table(
    "quarantined_records", (*_LINEAGE_FIELDS, *_ERROR_FIELDS, text("csv_text"))
)

# One row per rejected file, with the position and error details of its first invalid record.
REJECTED_FILES = Table(
    "rejected_files", (*_LINEAGE_FIELDS, *_ERROR_FIELDS, bigint("bad_records"))
)

# Streaming ingestion progress: one row per file for each micro-batch that contained its records.
FILE_PROGRESS = Table(
    "file_progress",
    (
        bigint("file_id"),
        bigint("loaded_rows"),
        bigint("rejected_rows"),
        money("total_revenue"),
    ),
)

# Raw rows with redelivered duplicates removed.
DISTINCT_SALES = Table("distinct_sales", RAW_SALES.fields)

# Incoming ids with no matching dimension row, recorded each time sales are validated.
MISSING_IDS = Table(
    "missing_ids",
    (
        text("column_name"),
        bigint("missing_id"),
        bigint("row_count"),
        date("first_sale_date"),
    ),
)

# Incoming rows held until their late-arriving customer, seller or product is in the warehouse.
HELD_SALES = Table("held_sales", RAW_SALES.fields)
