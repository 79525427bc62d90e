"""Line-level deduplication across documents, for boilerplate like footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.columns import (
    ASCII_WHITESPACE,
    ascii_lower,
    columns_except,
    let,
    null_to_empty,
    named_struct,
)
from gridlens.operators.joins import join_lookup
from gridlens.storage.scratch import materialize, scratch_scope

# Compare lines by two 64-bit hashes, since a single one would collide across billions of lines.
LINE_HASH_COLUMNS = ("hash_a", "hash_b")


def drop_shared_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lower-casing A-Z. A line of at least
    ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only in
    the document with the largest id, which retains all its occurrences.

    Each input row produces one output row. A null or empty text counts as one empty line and is
    unchanged. Rows with the same id count as one document; rows with a null id are not counted and
    keep all their lines. Texts may be of any length. Existing columns with the output names are
    overwritten, and empty input returns no rows.

    Duplicate detection shuffles only hashes and positions, and salts very common lines to limit
    skew. Texts are shuffled at most once, by id.
    """
    with scratch_scope():
        occurrences = materialize(_extract_long_lines(documents, min_chars))
        shared_lines = (
            occurrences.groupBy(*LINE_HASH_COLUMNS)
            .agg(
                F.count_distinct("doc_id").alias("n_documents"),
                F.max("doc_id").alias("keeper"),
            )
            .filter(F.col("n_documents") >= min_documents)
            .drop("n_documents")
        )
        lines_to_drop = materialize(
            join_lookup(occurrences, shared_lines, LINE_HASH_COLUMNS, "inner")
            .filter(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_set("position").alias("positions")),
            outlive_scope=True,
        )
    join_condition = (F.col("document.doc_id") == F.col("cut.doc_id")) & (
        F.xxhash64("document.text") == F.col("cut.text_hash")
    )
    passthrough_columns = columns_except(documents, ["text", "n_lines", "n_dropped"])
    reassembled = _reassemble(F.col("document.text"), F.col("cut.positions"))
    return (
        documents.alias("document")
        .join(lines_to_drop.alias("cut"), join_condition, "left")
        .select(
            *(f"document.{name}" for name in passthrough_columns),
            F.inline(F.array(reassembled)),
        )
        .select(
            *columns_except(documents, ["n_lines", "n_dropped"]), "n_lines", "n_dropped"
        )
    )


def _extract_long_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    )
    trimmed_lines = F.transform(
        F.split(null_to_empty("text"), "\n"),
        lambda x: F.btrim(x, F.lit(ASCII_WHITESPACE)),
    )
    return (
        texts.select(
            "doc_id", "text_hash", F.posexplode(trimmed_lines).alias("position", "line")
        )
        .filter(F.length("line") >= min_chars)
        .withColumn("line", ascii_lower(F.col("line")))
        .withColumns(
            {name: F.xxhash64(F.lit(name), "line") for name in LINE_HASH_COLUMNS}
        )
        .drop("line")
    )


def _reassemble(text: Column, dropped_positions: Column) -> Column:
    def build_result(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        cleaned_text = F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )
        return named_struct(
            text=F.when(dropped_positions.isNull(), text).otherwise(cleaned_text),
            n_lines=F.size(lines).cast("bigint"),
            n_dropped=F.coalesce(F.array_size(dropped_positions), F.lit(0)).cast(
                "bigint"
            ),
        )

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), build_result)
