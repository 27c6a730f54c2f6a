"""Mix sources to target weights using weighted sampling without replacement.

Each source contributes as many full epochs as fit in its target. For the remainder, each document
gets an exponential sampling key divided by its quality (Efraimidis and Spirakis, "Weighted random
sampling with a reservoir", 2006), and documents are selected in key order until their cumulative
size reaches the target. Only keys and sizes are sorted, and a large source spans several range
partitions. Documents are then compared with their source's cutoff key in place.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.selection import uniform_draw
from salesmart.llm.words import word_count
from salesmart.operators.lookup import lookup, skew_aware_lookup
from salesmart.operators.ordering import with_row_number, with_running_total
from salesmart.scratch import materialize

LEAST_QUALITY, GREATEST_QUALITY = 1e-9, 1e9

_ADDED_COLUMNS = ("size", "source_size", "target", "copies")


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add the ``size``, ``source_size``, ``target`` and ``copies`` columns to each document.

    The budget, ``budget_share`` times the total size, is split across sources by ``weights``, a
    mapping or a table of ``source`` and ``weight``. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed. Sizes are word counts unless ``size`` gives
    another measure, such as token counts. A source deviates from its target by at most half the
    size of the document at the cutoff.

    Null is treated as a source of its own. Sources without a positive weight and documents of zero
    or null size get no copies. Documents with a null or non-positive ``quality`` are sampled last.
    Rows with the same id, size and quality get the same key and are sampled as one document.
    """
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    quality = (
        F.lit(1.0) if quality is None else F.nanvl(quality.cast("double"), F.lit(0.0))
    )
    quality = F.least(
        F.greatest(quality, F.lit(LEAST_QUALITY)), F.lit(GREATEST_QUALITY)
    )
    payload = F.struct("*").dropFields(*_ADDED_COLUMNS).alias("document")
    keyed = documents.select(
        payload,
        F.struct("source").alias("pool"),
        size.alias("size"),
        quality.alias("quality"),
    ).withColumn(
        "key", -F.log(uniform_draw(seed, "document.doc_id", "size")) / F.col("quality")
    )

    key_sizes = materialize(
        keyed.groupBy("pool", "key").agg(F.sum("size").alias("size"))
    )
    pools = key_sizes.groupBy("pool").agg(F.sum("size").alias("source_size"))
    pools = materialize(
        lookup(pools, _build_weight_table(documents, weights), "pool").fillna(0)
    )
    pools = _with_cutoff_keys(_with_targets(pools, budget_share, max_epochs), key_sizes)

    extra_copy = F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False)).cast(
        "long"
    )
    copies = F.when(F.col("size") > 0, F.col("epochs") + extra_copy).otherwise(0)
    planned = skew_aware_lookup(keyed, (pools, ["pool"]), deal_by="key")
    return planned.withColumn("copies", copies).select("document.*", *_ADDED_COLUMNS)


def explode_copies(planned: DataFrame) -> DataFrame:
    """Expand a mix plan into one row per document copy, with a zero-based ``epoch``."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    return planned.withColumn("epoch", F.explode(epochs))


def assign_weights_round_robin(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign the weights round-robin to the sources, ordered by name with nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_row_number(sources, [F.asc_nulls_last("source")], "place", after=-1)
    weight = F.get(
        F.lit([float(w) for w in weights]), (F.col("place") % len(weights)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def prose_share(text: Column | str) -> Column:
    """Return the fraction of letters and whitespace in a text, as a model-free quality weight."""
    return 1 - F.try_divide(F.regexp_count(text, F.lit(r"[^\p{L}\s]")), F.length(text))


def _build_weight_table(
    documents: DataFrame, weights: Mapping | DataFrame
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = documents.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
    positive_weights = weights.filter("weight > 0").groupBy(
        F.struct("source").alias("pool")
    )
    return positive_weights.agg(F.max("weight").cast("double").alias("weight"))


def _with_targets(
    pools: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by weighted water-filling until the budget is spent or all are capped."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        remaining = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = pools.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return pools.withColumn("target", F.least(capacity, weight * level))
        level = next_level


def _with_cutoff_keys(pools: DataFrame, key_sizes: DataFrame) -> DataFrame:
    """Add each pool's full ``epochs`` and the cutoff ``last_key`` of its partial epoch, if any."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    pools = with_running_total(pools, ["pool"], "source_size", "pool_end").drop("place")
    pools = materialize(pools.withColumn("epochs", epochs))

    # Derive per-pool running totals from a global one by subtracting the preceding pools' sizes.
    cumulative = materialize(
        with_running_total(key_sizes, ["pool", "key"], "size", "end")
    )
    pool_running_total = F.col("end") - F.col("pool_end") + F.col("source_size")
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    sampled = skew_aware_lookup(cumulative, (pools, ["pool"]), deal_by="key")
    sampled = sampled.filter(pool_running_total - F.col("size") / 2 < remainder)
    cutoff_keys = sampled.groupBy("pool").agg(F.max("key").alias("last_key"))
    return materialize(lookup(pools, cutoff_keys, "pool"))
