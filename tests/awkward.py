"""Synthetic edge-case tables with many ties, nulls, orphan keys, skewed keys and unusual strings."""

import datetime
import random
from decimal import Decimal

from salesmart.schema import warehouse
from salesmart.schema.raw import CSV_RECORDS, RAW_SALES
from salesmart.schema.table import Field, Table
from tests.support import csv_file, csv_record

# Includes NFC and NFD accents, and two characters that sort differently in UTF-16 and by code point.
EDGE_CASE_STRINGS = [
    "a",
    "A",
    " a",
    "ab",
    "",
    "é",
    "é",
    "～",
    "\U0001f43e",
    'x,"y"\r\n\\',
]
LOCATION_NAMES = ["a", "A", "", "\U0001f43e"]
AMOUNTS = ["0", "0.01", "0.02", "-0.01", "-10", "10", "19.99", "99999999.99"]
RATINGS = ["1", "4.5", "9.99"]
DATES = [
    "1970-01-01",
    "2022-12-31",
    "2023-01-01",
    "2023-01-30",
    "2023-01-31",
    "2023-02-28",
]
DATES += ["2023-12-01", "2024-01-31", "2024-02-29"]

DIMENSION_IDS = {
    warehouse.DIM_COUNTRY: [1, 2, 4],
    warehouse.DIM_PET_TYPE: [1, 3, 4],
    warehouse.DIM_CATEGORY: [*range(1, 9)],
    warehouse.DIM_CITY: [*range(1, 16)],
    warehouse.DIM_CUSTOMER: [-3, 0, *range(2, 20), 2**40],
    warehouse.DIM_SELLER: [0, *range(2, 40)],
    warehouse.DIM_PRODUCT: [-3, 0, *range(2, 30)],
    warehouse.DIM_STORE: [*range(1, 80, 2)],
    warehouse.DIM_SUPPLIER: [*range(1, 80, 2)],
}

# Deliberately malformed fields and records.
BAD_RECORDS = [
    csv_record() + ",",
    csv_record()[1:],
    csv_record(store_name='"open'),
    csv_record(store_name='in"side'),
    csv_record(id='""'),
    csv_record(customer_age="2147483648", sale_date="never"),
    csv_record(product_rating="10.00"),
    csv_record(sale_date="2/29/2023"),
    csv_record(customer_postal_code="\U0001f43e" * 21, sale_quantity="x"),
    ",".join(RAW_SALES.columns),
    "",
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    tables = {}
    for table, ids in DIMENSION_IDS.items():
        tables[table] = [_random_row(rng, table) | {table.id: key} for key in ids]
    for table in (warehouse.DIM_COUNTRY, warehouse.DIM_PET_TYPE):
        for row, name in zip(tables[table], LOCATION_NAMES, strict=False):
            row[table.unique[0]] = name

    sale_ids = [*range(-20, 200), *rng.sample(range(1000, 2**45), 180)]
    sales = [
        _random_row(rng, warehouse.SALES_FACT) | {"sale_id": key} for key in sale_ids
    ]
    tables[warehouse.SALES_FACT] = sales

    raw_rows = [_random_row(rng, RAW_SALES) for _ in range(300)]
    tables[RAW_SALES] = [*raw_rows, *raw_rows[:10], *[raw_rows[10]] * 100, {}, {}]

    valid_records = [_to_csv_record(row) for row in raw_rows]
    tables[CSV_RECORDS] = [
        *csv_file(-1, *valid_records[:60], *valid_records[:5], csv_record()),
        *csv_file(2),
        *csv_file(3, *valid_records[60:70], *BAD_RECORDS),
        *csv_file(4, *valid_records[70:120]),
        *csv_file(5, BAD_RECORDS[2]),
    ]
    return tables


def _random_row(rng: random.Random, table: Table) -> dict:
    return {
        field.name: (
            None
            if not field.required and rng.random() < 0.12
            else _random_value(rng, field)
        )
        for field in table.fields
    }


def _random_value(rng: random.Random, field: Field):
    for table, ids in DIMENSION_IDS.items():
        if field.name.endswith(table.id):
            orphan_id = max(ids) + 1
            return ids[1] if rng.random() < 0.35 else rng.choice([*ids, orphan_id])
    if field.is_text:
        is_key_part = field.name.endswith(("city", "country", "category"))
        is_name = field.name in ("name", "city_name", "store_name")
        return rng.choice(
            LOCATION_NAMES if is_key_part or is_name else EDGE_CASE_STRINGS
        )
    if field.sql_type == "date":
        return datetime.date.fromisoformat(rng.choice(DATES))
    if field.sql_type.startswith("decimal"):
        return Decimal(
            rng.choice(RATINGS if field.name.endswith("rating") else AMOUNTS)
        )
    return rng.choice([-2, 0, 1, 1, 2, 3, 2**31 - 1])


def _to_csv_record(row: dict) -> str:
    def format_field(value) -> str:
        if isinstance(value, datetime.date):
            return f"{value.month}/{value.day}/{value.year}"
        if isinstance(value, str) and (not value or set(value) & set(',"\r\n')):
            return '"' + value.replace('"', '""') + '"'
        return str(value)

    return csv_record(
        **{
            name: format_field(value)
            for name, value in row.items()
            if value is not None
        }
    )
