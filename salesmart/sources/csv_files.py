"""Split CSV export files into records in parallel, regardless of file size.

A quoted field may contain line breaks, so a task that starts in the middle of a file cannot know
whether it is inside quotes; Spark's own reader therefore reads such a file in a single task. Here
each task tracks the quote state of its split for both possible start states, and one summary row
per split resolves the actual one. Only the lines of multiline records are shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.files import matching_paths
from salesmart.schema.raw import CSV_RECORDS
from salesmart.schema.table import Table
from salesmart.scratch import materialize
from salesmart.sources.csv_records import ANY_FIELD, OPEN_QUOTED_FIELD
from salesmart.sources.tables import Tables

SUFFIXES = (".csv", ".csv.gz")

# Broadcast the states of up to this many splits (250 TB at typical size); otherwise shuffle join.
MAX_BROADCAST_SPLITS = 2_000_000

# A malformed line never ends inside quotes, so corruption cannot spread past the next quote.
_ENDS_INSIDE_QUOTES = rf"\A(?:{ANY_FIELD},)*+{OPEN_QUOTED_FIELD}\z"

_FILE_ID = "xxhash64(_metadata.file_path) AS file_id"
_SPLIT_KEY = ["file_id", "split"]


class CsvFiles(Tables):
    """CSV export files exposed as the ``raw_sales_csv`` table.

    ``file_id`` is a hash of the file path, so it is stable across runs. If a quote is still open
    at the end of a file, each line of the unterminated record becomes a separate record.
    """

    def __init__(self, spark: SparkSession, paths: Iterable[str]):
        super().__init__(spark)
        self.paths = list(paths)

    @classmethod
    def matching(cls, spark: SparkSession, pattern: str) -> "CsvFiles":
        paths = matching_paths(spark, pattern)
        if not paths:
            raise FileNotFoundError(f"no file matches {pattern}")
        return cls(spark, paths)

    def read(self, table: Table) -> DataFrame:
        table.verify(self.stored_schema(table))
        lines_df = self.spark.read.text(self.paths, lineSep="\n").select(
            F.expr(_FILE_ID),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line"),
            F.col("value").rlike(_ENDS_INSIDE_QUOTES).alias("opens"),
            F.concat(F.lit('"'), "value")
            .rlike(_ENDS_INSIDE_QUOTES)
            .alias("stays_open"),
        )
        # Materialize because a second scan may use different split boundaries.
        return _assemble_records(materialize(_track_quote_state(lines_df)))

    def stored_schema(self, table: Table) -> StructType:
        return CSV_RECORDS.schema

    def names(self) -> DataFrame:
        """Return each file's ``file_id``, ``path`` and ``version`` (size and modification time)."""
        files_df = self.spark.read.format("binaryFile").load(self.paths)
        version_expr = "concat(length, '-', unix_millis(modificationTime)) AS version"
        return files_df.selectExpr(_FILE_ID, "path", version_expr)


def _track_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``position`` and its quote state for both possible split start states.

    ``outside`` assumes that the split starts outside quotes, ``inside`` that it starts inside.
    A line preserves the state, toggles it, or resets it to a fixed value. The state is therefore
    the parity of the lines that open a quote, counted from the last reset. A window function could
    compute this too, but would shuffle the text.
    """
    state_fields = ["continues", "is_open", "records_before"]

    def add_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_key, position, running_states = None, 0, {}
        for batch in filter(len, batches):
            keys = np.stack([batch[name].to_numpy() for name in _SPLIT_KEY])
            boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                if split_key != (split_key := tuple(keys[:, start])):
                    position = 0
                    running_states = {"outside": (False, 0), "inside": (True, 0)}
                chunk = batch[start:end]
                opens = np.asarray(chunk["opens"])
                stays_open = np.asarray(chunk["stays_open"])
                open_counts = np.cumsum(opens)
                chunk = chunk.drop_columns(["opens", "stays_open"])
                chunk = chunk.append_column(
                    "position", pa.array(position + np.arange(len(chunk)))
                )
                for start_state, (in_quotes, prior_records) in running_states.items():
                    resets = np.where(
                        opens == stays_open, open_counts - opens, -int(in_quotes)
                    )
                    is_open = (open_counts - np.maximum.accumulate(resets)) % 2 == 1
                    record_counts = prior_records + np.cumsum(~is_open)
                    state = [
                        np.r_[in_quotes, is_open[:-1]],
                        is_open,
                        record_counts - ~is_open,
                    ]
                    chunk = chunk.append_column(
                        start_state, pa.StructArray.from_arrays(state, state_fields)
                    )
                    running_states[start_state] = is_open[-1], record_counts[-1]
                position += len(chunk)
                yield chunk

    state_ddl = "struct<continues: boolean, is_open: boolean, records_before: long>"
    columns_ddl = "file_id long, split long, line string, position long"
    return lines_df.mapInArrow(
        add_quote_state, f"{columns_ddl}, outside {state_ddl}, inside {state_ddl}"
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    splits_df = materialize(_compute_split_start_states(lines_df))
    splits_df = (
        F.broadcast(splits_df)
        if splits_df.count() <= MAX_BROADCAST_SPLITS
        else splits_df
    )
    state = F.when(F.col("starts_quoted"), F.col("inside")).otherwise(F.col("outside"))
    unclosed_offset = F.col("position") - F.col("unclosed_from")
    record_no = F.col("records_before") + state["records_before"]
    numbered_df = lines_df.join(splits_df, _SPLIT_KEY).select(
        "file_id",
        (record_no + F.greatest(unclosed_offset, F.lit(0))).alias("record_no"),
        "line",
        F.struct("split", "position").alias("place"),
        ((unclosed_offset < 0) & (state["continues"] | state["is_open"])).alias(
            "is_part"
        ),
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "line")))["line"], "\n"
    )
    multiline_df = materialize(
        numbered_df.filter("is_part").groupBy("file_id", "record_no").agg(text)
    )
    records_df = (
        numbered_df.filter("NOT is_part").drop("place", "is_part").union(multiline_df)
    )
    return records_df.selectExpr(
        "file_id",
        "record_no",
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS csv_text",
    )


def _compute_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Return whether each split ``starts_quoted`` and how many records in its file end before it.

    ``unclosed_from`` is the position after the file's last complete record, relative to the split.
    """
    summary_aggs = [F.expr(f"""struct(
                max_by({start_state}.is_open, position) AS is_open,
                count_if(NOT {start_state}.is_open) AS records,
                max(position + 1) FILTER (WHERE NOT {start_state}.is_open) AS closed_lines
            ) AS {start_state}""") for start_state in ("outside", "inside")]
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("lines"), *summary_aggs
    )

    # Quote state propagates across splits by the same parity rule as across lines within a split.
    file_window = Window.partitionBy("file_id")
    prior_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_at_reset = F.when(
        F.col("outside.is_open") == F.col("inside.is_open"), F.col("opened")
    )
    starts_quoted = (
        F.col("opened") - F.zeroifnull(F.max(count_at_reset).over(prior_window))
    ) % 2 == 1
    closed_lines = F.max(F.col("lines_before") + F.col("own.closed_lines")).over(
        file_window
    )
    return (
        splits_df.withColumn("opened", F.count_if("outside.is_open").over(prior_window))
        .withColumn("starts_quoted", starts_quoted)
        .withColumn("own", F.expr("if(starts_quoted, inside, outside)"))
        .withColumn("lines_before", F.zeroifnull(F.sum("lines").over(prior_window)))
        .select(
            *_SPLIT_KEY,
            "starts_quoted",
            F.zeroifnull(F.sum("own.records").over(prior_window)).alias(
                "records_before"
            ),
            (F.zeroifnull(closed_lines) - F.col("lines_before")).alias("unclosed_from"),
        )
    )
