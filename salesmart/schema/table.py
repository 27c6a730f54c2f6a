"""Classes and helpers for declaring table schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from salesmart.errors import SchemaMismatchError

MONEY = DecimalType(20, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` is the referenced table.

    An ``optional`` column may be missing from files, in which case it is read as null.
    """

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False
    parent: Table | None = None
    optional: bool = False

    @property
    def sql_type(self) -> str:
        return self.type.simpleString()

    @property
    def is_text(self) -> bool:
        return isinstance(self.type, StringType)

    def accepts(self, data_type: DataType) -> bool:
        """Return whether ``data_type`` can be cast losslessly to this column's type."""
        match self.type, data_type:
            case LongType() | IntegerType(), IntegerType() | ShortType() | ByteType():
                return True
            case DecimalType(precision=precision, scale=scale), DecimalType():
                return (
                    data_type.scale <= scale
                    and data_type.precision - data_type.scale <= precision - scale
                )
        return data_type == self.type


@dataclass(frozen=True)
class Table:
    """A table's columns and constraints.

    ``key`` is the primary key, and ``generated_key`` marks it as a surrogate key. ``unique`` is a
    unique constraint that treats nulls as distinct. ``partition_by`` lists the partition columns.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    generated_key: bool = False
    unique: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def id(self) -> str:
        """The primary key column name. Only valid for single-column keys."""
        (column,) = self.key
        return column

    @property
    def parents(self) -> list[Table]:
        """Directly referenced tables. Each foreign key is named after its parent's primary key."""
        return [field.parent for field in self.fields if field.parent]

    @property
    def ancestors(self) -> list[Table]:
        """All tables reachable through foreign keys, in depth-first preorder."""
        return [
            table for parent in self.parents for table in (parent, *parent.ancestors)
        ]

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type, in schema order."""
        return [f"CAST(`{f.name}` AS {f.sql_type}) AS `{f.name}`" for f in self.fields]

    def verify(self, schema: StructType) -> None:
        """Raise if ``schema`` is missing a non-optional column or has an incompatible type."""
        types = {column.name: column.dataType for column in schema}
        errors = []
        for field in self.fields:
            if field.name not in types:
                errors += [] if field.optional else [f"{field.name} is missing"]
            elif not field.accepts(types[field.name]):
                actual = types[field.name].simpleString()
                errors.append(f"{field.name} is {actual}, not {field.sql_type}")
        if errors:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(errors)}")


def text(name: str, max_length: int | None = None) -> Field:
    return Field(name, StringType(), max_length)


def integer(name: str) -> Field:
    return Field(name, IntegerType())


def bigint(name: str) -> Field:
    return Field(name, LongType())


def decimal(name: str, precision: int, scale: int) -> Field:
    return Field(name, DecimalType(precision, scale))


def money(name: str) -> Field:
    return Field(name, MONEY)


def double(name: str) -> Field:
    return Field(name, DoubleType())


def date(name: str) -> Field:
    return Field(name, DateType())


def boolean(name: str) -> Field:
    return Field(name, BooleanType())


def link(parent: Table) -> Field:
    return Field(parent.id, LongType(), parent=parent)


def required(field: Field) -> Field:
    return replace(field, required=True)


def optional(field: Field) -> Field:
    return replace(field, optional=True)
