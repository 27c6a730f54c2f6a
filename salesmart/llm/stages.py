"""Run pipeline stages sequentially, each on the materialized output of the previous stage."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from salesmart.files import create_empty_file, matching_paths
from salesmart.llm.queries import read_table
from salesmart.operators.fingerprint import fingerprint
from salesmart.scratch import materialize_with_cleanup, temporary_steps

log = logging.getLogger(__name__)

# A (name, transform) pair. The transform takes the session, the documents and the corpus directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_FINISHED = "_FINISHED"
_HASH_ROUNDS = 600_000


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], corpus_dir: str
) -> DataFrame:
    """Run the stages on the corpus's ``documents`` and write the output to the shared directory.

    Once a stage's output is written, its intermediate tables and the previous stage's output are
    deleted. At most two outputs are therefore stored at a time, and only the final one is retained.
    """
    if not stages:
        return read_table(spark, corpus_dir, "documents")
    *upstream_stages, (_, transform) = stages
    return materialize_with_cleanup(
        spark,
        lambda: transform(
            spark, run_stages(spark, upstream_stages, corpus_dir), corpus_dir
        ),
    )


def resume_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    corpus_dir: str,
    checkpoint_dir: str,
    settings: str = "",
) -> DataFrame:
    """Like ``run_stages``, but checkpoint every stage and resume from the last completed one.

    A checkpoint is reused only if the corpus files, stage names and ``settings`` are unchanged.
    ``settings`` represents anything else the output depends on and may contain secrets. Partially
    written checkpoints are ignored. Nothing under ``checkpoint_dir`` is deleted or overwritten.
    """
    run_dir = f"{checkpoint_dir.rstrip('/')}/{_run_fingerprint(spark, stages, corpus_dir, settings)}"

    def load_or_run_stage(stage_number: int) -> DataFrame:
        if not stage_number:
            return read_table(spark, corpus_dir, "documents")
        name, transform = stages[stage_number - 1]
        stage_dir = f"{run_dir}/{stage_number}-{name}"
        if success_markers := matching_paths(spark, f"{stage_dir}/*/{_FINISHED}"):
            path = min(success_markers).removesuffix(f"/{_FINISHED}")
        else:
            documents = load_or_run_stage(stage_number - 1)
            path = f"{stage_dir}/attempt-{uuid4().hex}"
            with temporary_steps(spark):
                transform(spark, documents, corpus_dir).write.parquet(path)
            create_empty_file(spark, f"{path}/{_FINISHED}")
        result = spark.read.parquet(path)
        log.info("%s left %d rows in %s", name, result.count(), path)
        return result

    return load_or_run_stage(len(stages))


def _run_fingerprint(
    spark: SparkSession, stages: Sequence[Stage], corpus_dir: str, settings: str
) -> str:
    """Fingerprint a run's inputs. The hash is deliberately slow to protect secret ``settings``."""
    files = spark.read.load(
        f"{corpus_dir}/*.parquet", "binaryFile", recursiveFileLookup=True
    )
    files_fingerprint = fingerprint(files.select("path", "length", "modificationTime"))
    salt = " ".join([files_fingerprint, *(name for name, _ in stages)])
    return hashlib.pbkdf2_hmac(
        "sha256", settings.encode(), salt.encode(), _HASH_ROUNDS, 12
    ).hex()
