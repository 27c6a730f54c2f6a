"""Build a training mix from raw documents in five sequential stages.

Each stage takes the session, the previous stage's output and the corpus directory, which contains
the ``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns,
including any extra ones. Empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.jaccard import drop_near_duplicates
from salesmart.llm.mixing import explode_copies
from salesmart.llm.pseudonyms import SECRET_CONF_KEY, pseudonymize, get_session_secret
from salesmart.llm.quality import filter_by_quality
from salesmart.llm.queries import plan_default_mix, read_table
from salesmart.llm.selection import unique_column_name
from salesmart.llm.stages import resume_stages, run_stages
from salesmart.scratch import temporary_steps
from salesmart.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling. Null and blank texts are dropped; duplicates are kept."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of their five-word shingles.

    Keeps the lowest id per cluster and one row per id. Rows with no words or no id pass through.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars``. All rows are kept and null texts stay null."""
    kinds_column = unique_column_name(docs, "pii_kinds")
    pseudonymized = pseudonymize(
        docs, get_session_secret(spark), kinds_column=kinds_column
    ).drop(kinds_column)
    return pseudonymized.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and sampled ``epoch``, excluding documents with no words."""
    return explode_copies(plan_default_mix(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", pseudonymize_pii),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    return run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--work", help="a folder that keeps each stage's result for a restart"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    if not (secret := spark.conf.get(SECRET_CONF_KEY, "")):
        parser.error(f"set {SECRET_CONF_KEY}, or anybody can reverse the pseudonyms")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    with temporary_steps(spark):
        if args.work:
            mix = resume_stages(spark, STAGES, args.corpus, args.work, secret)
        else:
            mix = run(spark, args.corpus)
        mix.write.parquet(args.output)


if __name__ == "__main__":
    main()
