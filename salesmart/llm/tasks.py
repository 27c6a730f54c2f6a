"""Run Python functions over Arrow batches, converting small slices at a time to limit memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Lower Spark's 64 MB default, since every running task holds several copies of a batch off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

BATCH_SLICE_BYTES = 2**19
OUTPUT_BATCH_ROWS = 256


def apply_row_udf(
    func: Callable, return_type: str, *columns: Column | str, pinned: bool = False
) -> Column:
    """Apply ``func`` row by row to ``columns`` as an Arrow UDF with the DDL ``return_type``.

    ``pinned`` marks the UDF as nondeterministic, so Spark does not push a filter on its result
    ahead of cheaper steps that remove rows.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        results = [
            pa.array([func(*row) for row in _iter_rows(batch_slice)], arrow_type)
            for batch_slice in slice_batch(batch)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    _limit_batch_size(SparkSession.active())
    udf = F.arrow_udf(apply, return_type)
    return (udf.asNondeterministic() if pinned else udf)(*columns)


def map_batches(df: DataFrame, func: Callable, output_schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a limited batch size."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, output_schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields rows matching ``output_schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice for batch in batches for batch_slice in slice_batch(batch)
        )
        output_rows = iter(
            func(row for batch_slice in slices for row in _iter_rows(batch_slice))
        )
        while chunk := list(islice(output_rows, OUTPUT_BATCH_ROWS)):
            columns = zip(zip(*chunk, strict=True), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(*column) for column in columns], schema=arrow_schema
            )

    return map_batches(df, apply, output_schema)


def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``BATCH_SLICE_BYTES``, each with at least one row."""
    rows_per_slice = max(1, len(batch) * BATCH_SLICE_BYTES // max(batch.nbytes, 1))
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )


def _limit_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*map(_to_python_values, batch.columns), strict=True)


def _to_python_values(column: pa.Array) -> Iterable:
    """Convert a column to Python values, using NumPy arrays for lists of primitives."""
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()
