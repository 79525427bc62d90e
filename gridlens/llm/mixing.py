"""Source mixing to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.columns import columns_except, let, null_to_empty, named_struct
from gridlens.operators.joins import join_lookup
from gridlens.storage.scratch import materialize

ADDED_COLUMNS = ("repetition_rate", "copy_no", "shuffle_key")


def compute_repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, ``target_share`` and required ``repetition_rate`` of each ``source``.

    Size is the character count plus one end-of-document marker per document. The target size of
    the mix is ``epochs`` times the input size. ``weights`` are normalised over the sources present,
    and unlisted sources get zero weight. The default weight is ``size ** (1 / temperature)``, which
    upsamples small sources. Null is treated as a separate source.
    """
    factors = [epochs, *(weights or {}).values()]
    if temperature <= 0 or not all(0 <= factor < math.inf for factor in factors):
        raise ValueError(
            "Weights and epochs must be finite and not negative, temperature above 0."
        )
    sizes = documents.groupBy("source").agg(
        F.sum(F.length(null_to_empty("text")) + 1).alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = materialize(sizes.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("repetition_rate")
    )


def replicate(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the copies.

    The Poisson mean is the source's ``repetition_rate``; sources without a rate are dropped. Adds
    that rate, a 1-based ``copy_no`` and ``shuffle_key``, by which the result is globally sorted.

    Copy counts and order are derived from hashes of the seed and id, so the mix is deterministic
    across retries and clusters. Rows with the same id share a random draw, and rows with a null id
    are seeded by their text. Null, empty and very long texts are sampled like any other. Rows are
    never grouped by source. Existing output columns are overwritten, and empty input returns no
    rows.
    """
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    packed = documents.select(
        "source",
        doc_hash.alias("identity"),
        F.struct(*columns_except(documents, ADDED_COLUMNS)).alias("document"),
    )
    uniform = F.shiftrightunsigned("identity", 11) / float(1 << 53)
    n_copies = poisson_quantile(F.col("repetition_rate"), uniform)
    copy_numbers = let(n_copies, lambda n: F.when(n > 0, F.sequence(F.lit(1), n)))
    return (
        join_lookup(
            packed, rates.select("source", "repetition_rate"), ["source"], "inner"
        )
        .withColumn("copy_no", F.explode(copy_numbers))
        .withColumn("shuffle_key", F.xxhash64("identity", "copy_no"))
        .select("document.*", *ADDED_COLUMNS)
        .orderBy("shuffle_key")
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents at the repetition rates that give each source its target share."""
    return replicate(
        documents,
        compute_repetition_rates(documents, weights, temperature, epochs),
        seed,
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``."""

    def add_term(state: Column, count: Column) -> Column:
        # Compute terms in log space, since exp(-mean) underflows for means above about 745.
        log_term = state["log_term"] + F.log(mean / count)
        next_state = named_struct(
            count=count, log_term=log_term, total=state["total"] + F.exp(log_term)
        )
        return F.when(state["total"] >= probability, state).otherwise(next_state)

    # The tail probability beyond this count is below double-precision machine epsilon.
    max_count = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    initial_state = named_struct(count=F.lit(0), log_term=-mean, total=F.exp(-mean))
    return F.aggregate(F.sequence(F.lit(1), max_count), initial_state, add_term)[
        "count"
    ]


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))
