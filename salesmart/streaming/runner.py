"""Run a streaming query that writes micro-batches to a folder with exactly-once semantics."""

import re
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.errors import SourceChangedError
from salesmart.files import create_empty_file, matching_paths
from salesmart.schema.table import Table
from salesmart.scratch import temporary_steps
from salesmart.sources import Folder

# State grows with the number of keys, so keep it off-heap and checkpoint it incrementally.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# How often a long-running stream polls for newly committed loads.
SECONDS_BETWEEN_LOOKS = 10

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger settings for a streaming job.

    With an ``interval``, such as "1 minute", the job runs until it is stopped. Without one, it
    processes the available files and returns.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation
    combines them map-side first. A key is new if all its rows have the same batch timestamp.
    """
    # Unlike first(), this picks the same row when a task is retried.
    row_hash = F.xxhash64(*df.columns)
    value_aggs = [
        F.min_by(column, row_hash).alias(column)
        for column in df.columns
        if column != key
    ]
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    per_key_df = (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(is_new, *value_aggs)
    )
    return per_key_df.filter("is_new").drop("is_new")


@dataclass(frozen=True)
class StreamSource:
    """A table in the ``inbox`` folder, read as a stream and transformed by ``plan``."""

    inbox: Folder
    table: Table
    plan: Callable[[DataFrame], DataFrame] = lambda df: df

    def parts(self) -> list[str]:
        """Return the paths of the table's plain files and committed loads, relative to ``inbox``."""
        paths = self.inbox.current_paths(self.table)
        return [re.search(r"[^/]+(/load=[^/]+)?$", path)[0] for path in paths]

    def read(self, parts: list[str], pace: TriggerConfig) -> DataFrame:
        reader = self.inbox.spark.readStream.schema(self.table.schema)
        reader = reader.options(
            maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d"
        )
        return self.plan(reader.parquet(f"{self.inbox.root}/{{{','.join(parts)}}}"))


def run_stream(
    stream_source: StreamSource,
    target: Folder,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    pace: TriggerConfig,
    mode: str = "append",
) -> None:
    """Pass each micro-batch to ``write_batch``, with a label that is stable across replays.

    A stateful stream must consume every batch in full, even one that has already been written.
    Raises ``SourceChangedError`` if the stream's initial source data has been replaced.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(batch_df.sparkSession):
            write_batch(batch_df, f"{name}-{batch_id}")

    checkpoint_dir = f"{target.root}/_streams/{name}"
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    is_stopped = False
    with target.as_only_writer():
        # Spark discovers new plain files automatically, but newly committed loads need a restart.
        while not is_stopped:
            parts = stream_source.parts()
            _require_same_start(target.spark, checkpoint_dir, parts[0])
            writer = (
                stream_source.read(parts, pace)
                .writeStream.outputMode(mode)
                .foreachBatch(process_batch)
            )
            with _state_settings(target.spark):
                query = (
                    writer.option("checkpointLocation", checkpoint_dir)
                    .trigger(**trigger)
                    .start()
                )
            try:
                while not (is_stopped := query.awaitTermination(SECONDS_BETWEEN_LOOKS)):
                    if pace.interval and stream_source.parts() != parts:
                        query.processAllAvailable()
                        break
            finally:
                query.stop()


def _require_same_start(spark: SparkSession, progress: str, first_part: str) -> None:
    start_marker = f"start={first_part.replace('/', '.')}"
    existing_markers = matching_paths(spark, f"{progress}/start=*")
    if not existing_markers:
        create_empty_file(spark, f"{progress}/{start_marker}")
    elif not existing_markers[0].endswith(f"/{start_marker}"):
        raise SourceChangedError(
            f"{first_part} replaced rows that were streamed; use a new target"
        )


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset state store configs while a starting query copies them."""
    with _query_start_lock:
        unset_configs = [
            name for name in STATE_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in unset_configs:
            spark.conf.set(name, STATE_SETTINGS[name])
        try:
            yield
        finally:
            for name in unset_configs:
                spark.conf.unset(name)
