"""Jobs that each run one text operator over the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (
    decontamination,
    filter_audit,
    hard_negatives,
    html_extraction,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    quality,
    quality_classifier,
    substring_dedup,
    toxicity,
    warc,
)
from gridlens.llm.columns import null_to_empty
from gridlens.llm.tables import read_text_table
from gridlens.operators.joins import join_lookup
from gridlens.storage.scratch import releasing_scratch, new_scratch_path


def archived_pages(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    output_dir = archive_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_text_table(spark, data_dir, "pages"), output_dir)
    pages = warc.extract_pages(
        warc.read_records(spark, output_dir),
        payload_bytes=F.length("payload").cast("bigint"),
        payload_digest=F.sha2("payload", 256),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_text(
    spark: SparkSession, data_dir: str, *, labelled_dir: str | None = None
) -> DataFrame:
    """Extract the main text of every page.

    The model is trained on synthetic layouts and the ``html, main_text`` rows of the Parquet table
    in ``labelled_dir``. Without that table, labels are derived from the pages' ``article`` markup.
    """
    pages = read_text_table(spark, data_dir, "pages")
    examples = (
        spark.read.parquet(labelled_dir) if labelled_dir else pages.select("html")
    )
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.train_extractor(examples)
    )
    return extracted.select("page_id", "url", "text", "n_chars", "confidence")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_text_table(spark, data_dir, "documents")
    held_out = _in_fold(1, n_folds=3)
    dictionaries = language_id.learn_dictionaries(documents.filter(~held_out))
    return language_id.identify_languages(documents, dictionaries).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        (F.col("detected_lang") == language_id.UNDETERMINED).alias("rejected"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents = read_text_table(spark, data_dir, "documents")
    held_out = _in_fold(0, n_folds=5)
    labels = read_text_table(spark, data_dir, "labels").filter(~held_out)
    return (
        toxicity.train_toxicity(documents, labels)
        .score(documents)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            F.col("toxicity").alias("score"),
            (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
            "abuse_weight",
            "quoted_weight",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned rules."""
    documents = read_text_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(
        documents, read_text_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.evaluate_quality(documents, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training without negative labels or the held-out third."""
    features = quality_classifier.describe(
        read_text_table(spark, data_dir, "documents")
    )
    held_out = _in_fold(1, n_folds=3)
    positives = (
        read_text_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .filter(~held_out)
    )
    score = quality_classifier.train_classifier(features, positives).probability(
        F.col("signals")
    )
    scored = features.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


@releasing_scratch
def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals and losses per language for every ordering of five filters.

    Filters A to E reject short, repetitive, uppercase-heavy, markup-containing and duplicate texts.
    """
    documents = read_text_table(spark, data_dir, "documents")
    filter_results = filter_audit.evaluate_text_filters(
        documents, null_to_empty("lang").alias("lang")
    )
    labels = (
        read_text_table(spark, data_dir, "labels")
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            *(
                F.bool_or(F.col(label) == 1).alias(label)
                for label in ("quality", "toxic")
            )
        )
    )
    filters = dict(zip("ABCDE", map(F.col, filter_audit.TEXT_FILTERS)))
    losses = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    labelled = join_lookup(filter_results, labels, ["doc_id"])
    return filter_audit.audit_filters(labelled, filters, F.col("lang"), losses).drop(
        "potential"
    )


def training_triples(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor_every: int = 50,
    n_positives: int = 5,
    n_negatives: int = 3,
) -> DataFrame:
    """Mine positives and hard negatives for embeddings with an id divisible by ``anchor_every``."""
    embeddings = read_text_table(spark, data_dir, "embeddings")
    is_anchor = F.col("vec_id") % anchor_every == 0
    return hard_negatives.mine_hard_negatives(
        embeddings, is_anchor, n_positives, n_negatives
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a digest of each result."""
    cleaned = line_dedup.drop_shared_lines(
        read_text_table(spark, data_dir, "documents")
    )
    digest = F.sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def similar_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.9,
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a cluster of similar documents.

    ``count_links`` adds each document's link count, which requires comparing every pair in a group
    of near-duplicates.
    """
    documents = read_text_table(spark, data_dir, "documents")
    return jaccard_join.cluster_similar_documents(
        documents, shingle_words, threshold, count_links
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 50
) -> DataFrame:
    """Count the bytes each document duplicates from earlier ones and hash the remaining text."""
    documents = read_text_table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_substrings(documents, min_bytes).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    overlaps = decontamination.find_overlaps(
        read_text_table(spark, data_dir, "documents"),
        read_text_table(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[str] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to each source's target share and return them in shuffled order.

    ``weights`` are given as ``web=0.7 books=0.3``. If omitted, ``temperature`` sets the shares.
    """
    documents = read_text_table(spark, data_dir, "documents")
    target_shares = {
        name: float(share) for name, share in (w.rsplit("=", 1) for w in weights or ())
    }
    return mixing.mix_sources(
        documents, target_shares or None, temperature, epochs, seed
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
