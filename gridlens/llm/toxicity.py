"""Toxicity scoring based on a learned lexicon, fuzzy matching and the context of each match."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm import arrays
from gridlens.llm.columns import sanitize_utf8, labelled_sample, let, expand_struct
from gridlens.llm.levenshtein import STEM_MARK
from gridlens.llm.toxic_terms import EVIDENCE_KINDS, Lexicon, tokenize
from gridlens.storage.scratch import materialize, scratch_scope

SCORES_SCHEMA = "toxicity double, abuse_weight double, quoted_weight double, toxic_terms array<string>"
WORD_COUNTS_SCHEMA = "word string, set_aside boolean, toxic int, clean int"
SHARD_BYTES = 6 << 20

# The intercept, then the log-odds coefficients for abusive, targeted and quoted use. These priors
# apply until labels update them: one high-confidence term flags a text, unless it is only quoted.
PRIOR_COEFFICIENTS = (-3.0, 6.0, 2.0, 1.0)
# Misspellings are too rare in labelled data to fit, so they get a fixed share of the term's weight.
MISSPELLED_SHARE = 0.95
PRIOR_STRENGTH = 0.2
# A term's weight is its squared toxic document fraction, smoothed with this many clean documents.
CLEAN_PSEUDO_COUNT = 4
MIN_WEIGHT = 0.25
STEM_LENGTHS = range(3, 10)
MIN_WORDS_PER_STEM, MIN_DOCUMENTS_PER_STEM = 4, 3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that map its evidence to a probability."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score from 0 to 1 and its supporting columns, without a shuffle.

        ``toxic_terms`` lists the matched words in order. Their weight is split into
        ``abuse_weight`` and ``quoted_weight``. Null and empty texts have no matches and score low.
        Each row is scored independently, without truncation. Existing columns with these names are
        overwritten, and empty input returns no rows.
        """
        scores = arrays.sharded_arrow_column(
            self._score_shard, SCORES_SCHEMA, SHARD_BYTES, sanitize_utf8("text")
        )
        return expand_struct(documents, scores)

    def _score_shard(self, texts: pa.Array) -> pa.Array:
        evidence, terms = self.lexicon.evidence(texts)
        evidence_by_kind = dict(zip(EVIDENCE_KINDS, evidence.T.astype(float)))
        return arrays.struct_array(
            toxicity=_sigmoid(_build_features(evidence) @ self.coefficients),
            abuse_weight=evidence_by_kind["exact"] + evidence_by_kind["misspelled"],
            quoted_weight=evidence_by_kind["quoted"],
            toxic_terms=terms,
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents whose ``labels.toxic`` is 0 or 1.

    The lexicon contains the lowercase ``known_terms`` and every word and stem that predicts the
    toxic label. The coefficients are fitted on a one-third holdout with a lexicon learned from the
    rest, so they reflect performance on unseen text. Without labels, the priors are used.
    """
    seed_weights = dict.fromkeys(known_terms, 1.0)
    with scratch_scope():
        sample_df = labelled_sample(documents, labels, "toxic", max_examples)
        examples_df = materialize(_deduplicate_examples(sample_df))
        counts_df = materialize(
            examples_df.mapInArrow(_count_words, WORD_COUNTS_SCHEMA)
        )
        train_lexicon = _learn_lexicon(
            counts_df.filter(~F.col("set_aside")), seed_weights
        )
        coefficients = _fit_coefficients(train_lexicon, examples_df.filter("set_aside"))
        return ToxicityModel(_learn_lexicon(counts_df, seed_weights), coefficients)


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Keep one example per label and word trigram MinHash, which near-duplicates usually share.
    Otherwise every rare word in a heavily duplicated toxic document would be learned as toxic.
    """

    def min_trigram_hash(words: Column) -> Column:
        def hash_trigram(word: Column, index: Column) -> Column:
            return F.xxhash64(word, F.get(words, index + 1), F.get(words, index + 2))

        return F.array_min(F.transform(words, hash_trigram))

    dedup_key = let(F.split("text", r"\s+"), min_trigram_hash).alias("family")
    return (
        examples_df.groupBy(dedup_key, "label")
        .agg(F.min_by(sanitize_utf8("text"), "doc_id").alias("text"))
        .select("text", "label", (F.pmod("family", 3) == 0).alias("set_aside"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-shard toxic and clean document frequencies for each word and stem."""
    for batch in batches:
        for chunk in arrays.slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SHARD_BYTES
        ):
            tokens = tokenize(batch["text"][chunk])
            doc_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), np.diff(tokens.word_bounds)
            )
            word_ids, doc_idx = _distinct_pairs(tokens.ids, doc_idx)
            yield _count_document_frequencies(
                batch, tokens.vocabulary, word_ids, doc_idx
            )
            lengths = pc.utf8_length(tokens.vocabulary).to_numpy()[word_ids]
            for length in STEM_LENGTHS:
                prefixes = pc.utf8_slice_codeunits(tokens.vocabulary, 0, length)
                stems = pc.binary_join_element_wise(
                    prefixes, STEM_MARK, ""
                ).dictionary_encode()
                has_stem = lengths >= length
                stem_doc_pairs = _distinct_pairs(
                    stems.indices.to_numpy()[word_ids[has_stem]], doc_idx[has_stem]
                )
                yield _count_document_frequencies(
                    batch, stems.dictionary, *stem_doc_pairs
                )


def _distinct_pairs(
    term_ids: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(term_ids.astype(np.int64) << 32 | doc_idx)
    return np.divmod(pairs[arrays.run_bounds(pairs)[:-1]], 1 << 32)


def _count_document_frequencies(
    examples: pa.RecordBatch, terms: pa.Array, term_ids: np.ndarray, doc_idx: np.ndarray
) -> pa.RecordBatch:
    group_keys = (
        2 * term_ids + examples["set_aside"].to_numpy(zero_copy_only=False)[doc_idx]
    )
    n_documents = np.bincount(group_keys)
    n_toxic = np.bincount(group_keys, examples["label"].to_numpy()[doc_idx])
    group_keys = np.flatnonzero(n_documents)
    return pa.record_batch(
        {
            "word": terms.take(group_keys // 2),
            "set_aside": group_keys % 2 == 1,
            "toxic": n_toxic[group_keys].astype(np.int32),
            "clean": (n_documents - n_toxic)[group_keys].astype(np.int32),
        }
    )


def _learn_lexicon(counts_df: DataFrame, seed_weights: dict[str, float]) -> Lexicon:
    totals = (F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts_df = materialize(counts_df.groupBy("word").agg(*totals))
    words_df = counts_df.filter(~F.col("word").endswith(STEM_MARK))
    n_documents = F.col("toxic") + F.col("clean")
    weight = F.pow(F.col("toxic") / (n_documents + CLEAN_PSEUDO_COUNT), 2)
    terms = (
        words_df.filter(F.length("word") > 1)
        .union(_select_stems(counts_df, words_df))
        .select(
            "word",
            weight.alias("weight"),
            (F.col("clean") / n_documents).alias("innocence"),
        )
        .filter(F.col("weight") >= MIN_WEIGHT)
        .collect()
    )
    lexicon = Lexicon(
        {term.word: term.weight for term in terms} | seed_weights,
        innocence={
            term.word: term.innocence for term in terms if term.word not in seed_weights
        },
    )

    def flag_misspellings(vocabulary: pa.Array) -> pa.Array:
        return pa.array(lexicon.weigh(vocabulary)[-1])

    is_fuzzy_match = arrays.sharded_arrow_column(
        flag_misspellings, "boolean", SHARD_BYTES, F.col("word")
    )
    allowlist = (
        words_df.filter(F.col("clean") >= F.col("toxic"))
        .filter(is_fuzzy_match)
        .collect()
    )
    return replace(lexicon, harmless=frozenset(row.word for row in allowlist))


def _select_stems(counts_df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Return the stems that occur in several words and several toxic documents, with their counts.

    As in scoring, n words with the same stem in one document count as sqrt(n). A prefix dominated
    by a single toxic word is excluded, regardless of how many other words share it.
    """
    length = F.explode(F.array(*map(F.lit, STEM_LENGTHS)))
    return (
        words_df.withColumn("length", length)
        .filter(F.length("word") >= F.col("length"))
        .groupBy(F.concat(F.left("word", "length"), F.lit(STEM_MARK)).alias("word"))
        .agg(
            *(F.sum(label).alias(f"{label}_uses") for label in ("toxic", "clean")),
            F.count_if(F.col("toxic") > 0).alias("n_words"),
            F.max("toxic").alias("commonest"),
        )
        .filter(f"n_words >= {MIN_WORDS_PER_STEM} AND toxic_uses >= 2 * commonest")
        .join(counts_df.filter(F.col("toxic") >= MIN_DOCUMENTS_PER_STEM), "word")
        .selectExpr("word", "sqrt(toxic * toxic_uses)", "sqrt(clean * clean_uses)")
    )


def _build_features(evidence: np.ndarray) -> np.ndarray:
    exact, misspelled, *context = evidence.T
    log_features = np.log1p([exact + MISSPELLED_SHARE * misspelled, *context])
    return np.column_stack([np.ones(len(evidence)), *log_features])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_coefficients(lexicon: Lexicon, examples_df: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the priors."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(_build_features(lexicon.evidence(texts)[0]).tolist())

    features_col = arrays.sharded_arrow_column(
        extract_features, "array<double>", SHARD_BYTES, F.col("text")
    )
    rows = sorted(examples_df.select(features_col, "label").collect())
    prior = np.array(PRIOR_COEFFICIENTS)
    features = np.array([row[0] for row in rows]).reshape(-1, len(prior))
    labels = np.array([row.label for row in rows])
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
