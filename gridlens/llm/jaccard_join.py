"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

The filter follows Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). Shingles are
sorted by ascending document frequency across the corpus. Each document's prefix is extended while
the estimated candidate cost justifies it. The longer the prefix, the more prefix tokens a candidate
must share before the full sets are compared.

Potentially similar sets are assigned to a candidate group, keyed by the id of a pivot set (the
``home`` column), so each set is shuffled once per group instead of once per pair. Identical sets
are deduplicated first. Large groups are split into blocks, and each task compares two blocks.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridlens.llm.components import connected_components
from gridlens.llm.shards import QUESTIONS, Shards, aggregate_requests
from gridlens.llm.shingle_sets import (
    FREQUENCY_AGGREGATOR,
    LINKS_SCHEMA,
    SETS_SCHEMA,
    ShardSets,
    compare_blocks,
)
from gridlens.operators.joins import join_lookup
from gridlens.storage.scratch import materialize, scratch_scope

SHARD_BYTES = 4 << 20
BYTES_PER_WORD = 6
# Maximum document frequency of a rare shingle. Documents that share a rare shingle are joined
# pairwise; those that share a frequent one are matched in blocks.
MAX_RARE = 32
# Target number of tokens per block. Each set also counts for a fixed overhead, which limits the
# number of small sets in a block.
BLOCK_TOKENS = 1 << 19
TOKENS_PER_SET = 512


def cluster_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Return one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in its component.

    Text is split into words on ASCII whitespace, with A-Z lower-cased. A document's shingle set
    holds its distinct n-grams of ``shingle_words`` words (as 64-bit hashes); a shorter document
    forms one shingle. Two documents are linked if their similarity is at least ``threshold``.

    ``count_links`` adds ``n_links``, the number of documents linked to each one. This requires
    comparing all pairs of distinct texts in a group of near-duplicates; without it, most members
    of a large group need only one comparison.

    Null texts and texts without words have no links. For duplicate ids, the lexicographically
    greatest text is used. Rows with a null id are dropped. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold lies in (0, 1]."
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    with scratch_scope():
        shingle_sets = materialize(_sets(documents, shingle_words, min_similarity))
        distinct_sets = materialize(_deduplicate_sets(shingle_sets))
        candidates = _assign_candidate_groups(distinct_sets, min_similarity)
        if count_links:
            candidates = candidates.withColumn("settled", F.lit(False))
        else:
            candidates = materialize(
                _mark_pivot_matches(candidates, distinct_sets, min_similarity)
            )
        clusters = _assign_components(
            shingle_sets, distinct_sets, materialize(_links(candidates, min_similarity))
        )
        return materialize(
            clusters if count_links else clusters.drop("n_links"), outlive_scope=True
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each similarity cluster, preserving all columns.

    For duplicate ids, one row with the lexicographically greatest text is kept. All rows with a
    null id are kept.
    """
    clusters = cluster_similar_documents(documents, shingle_words, threshold)
    duplicates = clusters.where(F.col("doc_id") != F.col("component_id"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("document.text"))
    )
    return (
        documents.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.struct("*").alias("document"))
        .withColumn("place", row_number)
        .where("place = 1")
        .join(duplicates, "doc_id", "left_anti")
        .select("document.*")
        .union(documents.where(F.col("doc_id").isNull()))
    )


def _sets(documents: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    shards = Shards(documents, SHARD_BYTES)
    routing = shards.routing(BYTES_PER_WORD)

    def count_shingles(shard, rows):
        return ShardSets(rows, width, routing).count(shard)

    def build_prefixes(_, rows, frequencies):
        return ShardSets(rows, width, routing).with_prefixes(
            frequencies, threshold, MAX_RARE
        )

    frequencies = aggregate_requests(
        shards.map(count_shingles, QUESTIONS), FREQUENCY_AGGREGATOR, routing
    )
    return shards.map_with(frequencies, build_prefixes, from_arrow_schema(SETS_SCHEMA))


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    value_columns = [
        name for name in shingle_sets.columns if name not in ("doc_id", "digest")
    ]
    return (
        shingle_sets.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in value_columns),
        )
    )


def _assign_candidate_groups(
    distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per set and group. A pair is compared only in the first group it shares."""
    frequent_token_groups = _group_by_frequent_tokens(distinct_sets, threshold)
    memberships = _group_by_rare_tokens(distinct_sets).union(frequent_token_groups)
    groups_per_set = memberships.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("home")).alias("homes")
    )
    return (
        materialize(distinct_sets.join(groups_per_set, "doc_id"))
        .select("*", F.posexplode("homes").alias("n_earlier", "home"))
        .withColumn("earlier_homes", F.slice("homes", 1, F.col("n_earlier")))
        .drop("digest", "homes", "n_earlier", "n_rare")
    )


def _group_by_rare_tokens(distinct_sets: DataFrame) -> DataFrame:
    """Group pairs that share enough prefix tokens, assuming all their frequent tokens match too."""
    postings = distinct_sets.select(
        "doc_id",
        "matches",
        (F.col("n_prefix") - F.col("n_rare")).alias("n_frequent"),
        F.explode(F.slice("tokens", 1, F.col("n_rare"))).alias("token"),
    ).withColumn("home", F.min("doc_id").over(Window.partitionBy("token")))
    min_rare_matches = F.least("a.matches", "b.matches") - F.least(
        "a.n_frequent", "b.n_frequent"
    )
    return (
        postings.alias("a")
        .join(postings.alias("b"), F.expr("a.token = b.token AND a.doc_id < b.doc_id"))
        .select("a.doc_id", "b.doc_id", min_rare_matches, "a.home")
        .toDF("first", "second", "missing", "home")
        .groupBy("first", "second", "missing")
        .agg(F.count("*").alias("shared"), F.min("home").alias("home"))
        .where(F.col("shared") >= F.col("missing"))
        .select(F.explode(F.array("first", "second")).alias("doc_id"), "home")
    )


def _group_by_frequent_tokens(
    distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Group all sets whose first shared token may be a frequent one.

    That token must be in the minimal prefix of both sets. Among the sets containing it, the pivot
    is the one with the most frequent tokens in that prefix. In a cluster of near-duplicates, this
    is the least edited set, so nearly all members get the same pivot.

    The overlap of two sets is bounded by the number of tokens from their first shared token onward.
    This gives an upper bound, ``reach``, on the size of a matching set. A heavily edited copy that
    cannot match even the smallest set with the token is pruned, which avoids comparing it with the
    whole group.
    """
    numerator, denominator = threshold.as_integer_ratio()
    n_frequent = F.col("n_prefix") - F.col("matches") + 1 - F.col("n_rare")
    postings = distinct_sets.where(n_frequent > 0).select(
        "doc_id",
        "size",
        (F.shiftleft(n_frequent.cast("bigint"), 32) + F.hash("doc_id")).alias("claim"),
        (F.size("tokens") - F.col("n_rare")).cast("bigint").alias("n_left"),
        F.posexplode(F.slice("tokens", F.col("n_rare") + 1, n_frequent)).alias(
            "place", "token"
        ),
    )
    postings = postings.withColumn(
        "reach",
        F.expr(f"(n_left - place) * {numerator + denominator} div {numerator} - size"),
    )
    token_groups = postings.groupBy("token").agg(
        F.max_by("doc_id", "claim").alias("home"),
        F.count("*").alias("n_holders"),
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
    )
    token_groups = materialize(
        token_groups.where("n_holders > 1 AND min_size <= max_reach")
    )
    return (
        join_lookup(postings, token_groups, ["token"], "inner")
        .where("min_size <= reach AND size <= max_reach")
        .select("doc_id", "home")
    )


def _n_blocks(condition: Column) -> Column:
    total_tokens = F.sum(
        F.when(condition, F.size("tokens") + TOKENS_PER_SET).otherwise(0)
    )
    return F.ceil(total_tokens / BLOCK_TOKENS).cast("int")


def _mark_pivot_matches(
    candidates: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Flag candidates in multi-block groups as ``settled`` if they match the group's pivot.

    They are already connected through the pivot, so comparing two of them cannot change any
    component.
    """
    block_counts = candidates.groupBy("home").agg(
        _n_blocks(F.lit(True)).alias("n_blocks")
    )
    pivots = distinct_sets.select("doc_id", "size", "tokens").toDF(
        "home", "host_size", "host_tokens"
    )
    pivots = pivots.join(block_counts.where("n_blocks > 1"), "home", "left_semi")
    overlap = F.array_size(F.array_intersect("tokens", "host_tokens")).cast("bigint")
    numerator, denominator = threshold.as_integer_ratio()
    matches_pivot = (
        overlap * (numerator + denominator)
        >= (F.col("size") + F.col("host_size")) * numerator
    )
    return join_lookup(candidates, pivots, ["home"]).select(
        *candidates.columns, F.coalesce(matches_pivot, F.lit(False)).alias("settled")
    )


def _links(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each block of candidates not flagged ``settled`` with every block in its group."""
    matches_pivot = F.col("settled")
    block_counts = candidates.groupBy("home").agg(
        _n_blocks(~matches_pivot).alias("n_open"),
        _n_blocks(matches_pivot).alias("n_settled"),
    )
    block_counts = block_counts.where("n_open > 1 OR n_settled > 0")
    n_pending = F.coalesce("n_open", F.lit(1))
    n_matched = F.coalesce("n_settled", F.lit(0))
    row_hash = F.hash("doc_id", "home")
    block = F.when(matches_pivot, n_pending + F.pmod(row_hash, n_matched)).otherwise(
        F.pmod(row_hash, n_pending)
    )
    n_replicas = F.when(matches_pivot, n_pending).otherwise(n_pending + n_matched)
    block_pairs = (
        join_lookup(candidates, block_counts, ["home"])
        .where(n_replicas > 0)
        .withColumns(
            {"block": block, "prefix": F.slice("tokens", 1, F.col("n_prefix"))}
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .groupBy("home", "low_block", "high_block")
    )
    pivot_links = candidates.where(matches_pivot).select("doc_id", "home", F.lit(0))
    return block_pairs.applyInArrow(
        lambda sets: compare_blocks(threshold, sets), LINKS_SCHEMA
    ).union(pivot_links)


def _assign_components(
    shingle_sets: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.select("doc_id", "linked_to"))
    set_components = (
        distinct_sets.join(components.toDF("doc_id", "component"), "doc_id", "left")
        .join(
            links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
            "doc_id",
            "left",
        )
        .select(
            "digest",
            F.coalesce("component", "doc_id").alias("component_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    documents = shingle_sets.select(
        "doc_id", F.col("size").alias("n_shingles"), "digest"
    )
    is_singleton = F.col("digest").isNull()
    return (
        join_lookup(documents.where(~is_singleton), set_components, ["digest"], "inner")
        .drop("digest")
        .union(
            documents.where(is_singleton).select(
                "doc_id", "n_shingles", "doc_id", F.lit(0)
            )
        )
    )
