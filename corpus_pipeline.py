"""Build a shuffled training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
process full texts of any length, preserve extra columns regardless of their names, and return an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import decontamination, jaccard_join, line_dedup, mixing, quality
from gridlens.llm.tables import read_text_table
from gridlens.storage.scratch import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the labels.

    Null and empty texts are dropped. Duplicate rows and rows with a null id are evaluated
    independently.
    """
    rules = quality.learn_quality_rules(docs, read_text_table(spark, sf_dir, "labels"))
    return _unpack_columns(
        quality.evaluate_quality(_pack_columns(docs), rules).filter("kept")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, and drop documents with no remaining lines.

    Null and empty texts and rows with a null id are unchanged. Duplicate rows count as one document
    and are all retained. A shared line is kept only in the document with the largest id.
    """
    cleaned_df = line_dedup.drop_shared_lines(_pack_columns(docs)).filter(
        "n_dropped < n_lines"
    )
    length_cols = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return _unpack_columns(cleaned_df).withColumns(length_cols)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Keeps the smallest id in each group and one copy of duplicate rows. Null and empty texts never
    match, and all rows with a null id are retained.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are retained. Duplicate rows and rows with a null id are evaluated
    independently.
    """
    benchmark_df = read_text_table(spark, sf_dir, "benchmark")
    overlaps_df = decontamination.find_overlaps(_pack_columns(docs), benchmark_df)
    return _unpack_columns(overlaps_df.filter(~F.col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Null and empty texts are sampled normally, a null source is its own group, and duplicate rows
    are sampled identically. Sampling metadata columns are added only if their names are not in use.
    """
    mixed_df = mixing.mix_sources(_pack_columns(docs, "source"), temperature=2.0)
    existing = {name.lower() for name in docs.columns}
    return _unpack_columns(
        mixed_df, *(name for name in mixing.ADDED_COLUMNS if name not in existing)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor
    recomputes at most part of one stage. A stage's input and scratch tables are deleted once it
    finishes.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_text_table(spark, sf_dir, "documents")
        *upstream, (_, stage) = stages
        with scratch_scope():
            return materialize(
                stage(spark, run_stages(upstream), sf_dir), outlive_scope=True
            )

    return run_stages(STAGES)


def _pack_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select id and text, packing the other columns into a struct so they cannot be overwritten."""
    row = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", *required_cols, row.alias("row"))


def _unpack_columns(packed_df: DataFrame, *added_cols: str) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    return packed_df.select(row.alias("row"), *added_cols).select("row.*", *added_cols)
