"""Queries that run each operator with default settings on a full table in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import find_contamination
from salesmart.llm.extraction import extract_main_text
from salesmart.llm.jaccard import near_duplicate_groups
from salesmart.llm.licenses import scan_licenses
from salesmart.llm.mixing import plan_mix, prose_share, assign_weights_round_robin
from salesmart.llm.pseudonyms import pseudonymize, get_session_secret
from salesmart.llm.quality import score_quality
from salesmart.llm.search import quantize_vector, find_top_matches
from salesmart.llm.substrings import remove_repeated_passages

# Default mix: round-robin source weights, a budget of 1.5x the corpus, and at most two epochs.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_EPOCHS = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def plan_default_mix(documents: DataFrame) -> DataFrame:
    weights = assign_weights_round_robin(documents, MIX_WEIGHTS)
    quality = prose_share("text")
    return plan_mix(
        documents, weights, MIX_BUDGET_SHARE, MIX_MAX_EPOCHS, quality=quality
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the mix (``taken``) and its source's ``target``."""
    mix_plan = plan_default_mix(read_table(spark, folder, "documents"))
    word_count = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", word_count, "copies", "source"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduped = remove_repeated_passages(read_table(spark, folder, "documents"))
    n_removed = F.aggregate(
        "passages", F.lit(0).cast("long"), lambda acc, x: acc + x["n_words"]
    )
    return deduped.select(
        "doc_id", n_removed.alias("n_removed_words"), "passages", "text"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th vector, return the top 20 other vectors by quantized inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize_vector("embedding", 64)).toDF(
        "id", "terms"
    )
    top_matches = find_top_matches(
        vectors.filter("id % 20 = 0"), vectors, k=20, skip_own_id=True
    )
    return top_matches.withColumnRenamed("id", "vec_id")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and whether resampling ``selected`` it."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return score_quality(documents, labels)


def declared_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sorted ``licenses`` and its best-matching notice's ``containment``."""
    documents = read_table(spark, folder, "documents")
    licenses = F.sort_array(F.collect_list("license")).alias("licenses")
    matches = documents.select("doc_id").unionByName(scan_licenses(documents), True)
    return matches.groupBy("doc_id").agg(
        licenses, F.max("containment").alias("containment")
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document using the session's secret."""
    result = pseudonymize(
        read_table(spark, folder, "documents"), get_session_secret(spark)
    )
    return result.select(
        "doc_id", "text", F.size("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.9 over three-word shingles."""
    documents = read_table(spark, folder, "documents")
    return near_duplicate_groups(documents, shingle_words=3, threshold=0.9)
