"""Mine hard negatives for contrastive training: rows of another label that score near a positive.

The search is exact. Anchors are sorted so that similar ones share a block. Each task builds a
spanning tree over one block (see ``anchor_tree``) and streams one stripe of candidates against it
from shared storage. This avoids broadcasting the candidates or shuffling them per block, and
bounds task memory. Each task emits only its top-k candidates per anchor and score window,
regardless of how many rows share a label or vector.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.numbers import is_finite
from gridlens.llm.anchor_tree import AnchorTree, TopCandidates, to_padded_matrix
from gridlens.llm.columns import named_struct
from gridlens.llm.side_tables import SideTable, write_side_table
from gridlens.operators.joins import estimate_size_bytes
from gridlens.operators.ordering import SEQ, sort_into_slices
from gridlens.storage.scratch import materialize, scratch_scope

WINDOW = "struct<positive_id: bigint, positive_score: bigint, floor: bigint, ceiling: bigint>"
LEADERS = f"anchor_id bigint, window {WINDOW}, vec_id bigint, score bigint"
# Maximum rows per anchor block, rows per candidate batch, and vector components in either.
BLOCK_ROWS = 2048
BATCH_ROWS = 8192
MAX_NUMBERS = 1 << 21
STRIPE_BYTES = 256 << 20
# Number of leading components whose signs are used to sort anchors within a label.
ORDERING_SIGNS = 24


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Build training triplets from rows with a ``vec_id``, an ``embedding`` and a ``label``.

    Components are quantised to ``floor(scale * x)``, and a score is the integer inner product with
    the anchor. Candidates are ranked by descending score, with ties broken by ascending id. An
    anchor's positives are the top ``n_positives`` other rows with its label. Each positive is
    paired with the top ``n_negatives`` rows of other labels, numbered by ``rank``, whose scores
    fall within ``percent_range`` (inclusive) of the positive's score.

    Rows with a null id, label or vector, or with a non-finite component, are dropped. The rest are
    deduplicated by id, keeping the smallest by label and vector. Shorter vectors are zero-padded.
    Other columns are ignored, and empty input returns no rows. Vectors large enough that a score
    could overflow 64 bits raise an error.
    """
    min_percent, max_percent = percent_range
    if min(n_positives, n_negatives) < 1 or not 0 <= min_percent <= max_percent <= 100:
        raise ValueError(
            "Counts must be positive, and the percentages must rise from 0 to 100."
        )
    with scratch_scope():
        candidates, candidates_df = write_side_table(
            _quantise_embeddings(embeddings, is_anchor, scale)
        )
        search = partial(
            _search, candidates, estimate_size_bytes(candidates_df) // STRIPE_BYTES + 1
        )
        anchors = _assign_anchor_blocks(candidates_df.filter("is_anchor"))

        limits = np.iinfo(np.int64)
        unbounded_window = F.struct(*map(F.lit, (0, 0, limits.min, limits.max))).cast(
            WINDOW
        )
        positives = search(
            anchors.withColumn("windows", F.array(unbounded_window)), True, n_positives
        )

        score = F.col("score").cast("decimal(19)")
        window = named_struct(
            positive_id=F.col("vec_id"),
            positive_score=F.col("score"),
            floor=F.ceil(score * min_percent / 100),
            ceiling=F.floor(score * max_percent / 100),
        )
        windows = positives.groupBy("anchor_id").agg(
            F.collect_list(window.cast(WINDOW))
        )
        anchors_with_windows = anchors.join(windows.toDF("vec_id", "windows"), "vec_id")
        triplets = search(anchors_with_windows, False, n_negatives).select(
            "anchor_id",
            "window.positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "window.positive_score",
            F.col("score").alias("negative_score"),
        )
        return materialize(triplets, outlive_scope=True)


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    row = named_struct(
        label=F.col("label"), embedding=F.col("embedding"), is_anchor=is_anchor
    )
    vector = F.transform("row.embedding", lambda x: F.floor(scale * x.cast("double")))
    return (
        embeddings.filter(F.forall("embedding", is_finite))
        .filter("vec_id IS NOT NULL AND label IS NOT NULL")
        .select(F.col("vec_id").cast("bigint"), row.alias("row"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.label", vector.alias("vector"), "row.is_anchor")
    )


def _assign_anchor_blocks(anchors: DataFrame) -> DataFrame:
    """Group similar anchors into numbered blocks, creating enough blocks to use all cores."""
    n_anchors, n_dims = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    anchors_per_core = n_anchors // anchors.sparkSession.sparkContext.defaultParallelism
    block_size = min(BLOCK_ROWS - 1, MAX_NUMBERS // (n_dims or 1), anchors_per_core) + 1
    signs = F.transform(F.slice("vector", 1, ORDERING_SIGNS), lambda x: x >= 0)
    sorted_anchors = sort_into_slices(
        anchors.withColumn("signs", signs), "label", "signs", "vec_id"
    )
    return sorted_anchors.selectExpr(
        "vec_id", "label", "vector", f"{SEQ} div {block_size} AS block"
    )


def _search(
    candidates: SideTable,
    n_stripes: int,
    anchors: DataFrame,
    same_label: bool,
    count: int,
) -> DataFrame:
    """Return the top ``count`` candidates and their ``rank`` for each anchor and score window."""

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_top_candidates(candidates, n_stripes, tile, same_label, count)

    # Tiles are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    n_partitions = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        anchors.withColumn(
            "stripe", F.explode(F.sequence(F.lit(0), F.lit(n_stripes - 1)))
        )
        .repartition(n_partitions, "block", "stripe")
        .groupBy("block", "stripe")
        .applyInArrow(search_tile, LEADERS)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= count)
    )


def _find_top_candidates(
    candidates: SideTable, n_stripes: int, tile: pa.Table, same_label: bool, count: int
) -> pa.Table:
    anchor_ids, anchor_labels, vectors, windows = (
        tile[name].combine_chunks() for name in ("vec_id", "label", "vector", "windows")
    )
    n_dims = max(pc.max(vectors.value_lengths()).as_py(), 1)
    labels = anchor_labels.unique()
    anchor_ids_np = anchor_ids.to_numpy()
    anchor_codes = pc.index_in(anchor_labels, labels).to_numpy()
    tree = AnchorTree(to_padded_matrix(vectors, n_dims))
    top_k = TopCandidates(windows, count)

    def score_batch(batch: pa.RecordBatch) -> None:
        ids = batch["vec_id"].to_numpy()
        label_codes = pc.index_in(batch["label"], labels).fill_null(-1).to_numpy()

        def is_candidate(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            eligible = ((label_codes == anchor_codes[anchor]) == same_label) & (
                ids != anchor_ids_np[anchor]
            )
            return eligible & top_k.overlap(anchor, low, high)

        for anchor, indices, scores in tree.scores(
            to_padded_matrix(batch["vector"], n_dims), is_candidate
        ):
            top_k.admit(anchor, ids[indices], scores)

    batch_rows = min(BATCH_ROWS, MAX_NUMBERS // n_dims + 1)
    for batch in candidates.batches(batch_rows, tile["stripe"][0].as_py(), n_stripes):
        filtered_batch = (
            batch.filter(pc.is_in(batch["label"], labels)) if same_label else batch
        )
        if len(filtered_batch):
            score_batch(filtered_batch)
    return top_k.table(anchor_ids)
