"""Table sources and sinks: folders, databases, DataFrames and CSV files."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from salesmart.scratch import new_scratch_path
from salesmart.sources.csv_files import SUFFIXES, CsvFiles
from salesmart.sources.folder import Folder
from salesmart.sources.tables import Frames, Tables, WritableTables

__all__ = [
    "CsvFiles",
    "Folder",
    "Frames",
    "Source",
    "Tables",
    "Target",
    "WritableTables",
    "open_folder",
    "open_source",
    "open_target",
]

Source = str | os.PathLike | Mapping[str, DataFrame] | Tables
Target = str | os.PathLike | Folder | None


def open_source(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source`` to a ``Tables`` instance.

    Accepts a folder path, a CSV path or glob pattern, DataFrames by table name, or ``Tables``.
    """
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Frames(spark, source)
    path = os.fspath(source)
    return (
        CsvFiles.matching(spark, path)
        if path.endswith(SUFFIXES)
        else Folder(spark, path)
    )


def open_folder(spark: SparkSession, location: Source) -> Folder:
    """Like ``open_source``, but require a ``Folder``, for jobs that depend on its metadata."""
    folder = open_source(spark, location)
    if not isinstance(folder, Folder):
        raise TypeError(f"this job needs a folder, not {type(folder).__name__}")
    return folder


def open_target(spark: SparkSession, target: Target) -> Folder:
    """Resolve a job's ``target`` to a ``Folder``, defaulting to a new scratch folder."""
    return open_folder(
        spark, new_scratch_path(spark, "target") if target is None else target
    )
