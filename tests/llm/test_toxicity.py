"""Test fuzzy matching against a reference edit distance, context rules and held-out accuracy.

The insults used here are synthetic test data.
"""

import math
import random
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.llm import jobs
from gridlens.llm.levenshtein import Trie, allowed_edits
from gridlens.llm.toxic_terms import Lexicon
from gridlens.llm.toxicity import ToxicityModel, train_toxicity
from tests.llm.plain import make_documents_df
from tests.support import compute_roc_auc, values


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    transposition = (
        edit_distance(a[2:], b[2:]) + 1 if a[:2] == b[:2][::-1] else substitution
    )
    return min(
        substitution,
        transposition,
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
    )


def reference_match_term(lexicon: Lexicon, word: str) -> tuple[str | None, bool]:
    """Return ``(term, is_exact)`` for the highest-weighted match, preferring exact over fuzzy."""
    terms = sorted(
        lexicon.weights, key=lambda term: (lexicon.weights[term], term), reverse=True
    )
    for term in terms:
        if word == term or (term.endswith("*") and word.startswith(term[:-1])):
            return term, True
    for term in terms:
        max_edits = min(allowed_edits(term), 2 if lexicon.weights[term] >= 0.6 else 1)
        if word not in lexicon.harmless and edit_distance(term, word) <= max_edits:
            return term, False
    return None, False


def reference_toxicity_score(model: ToxicityModel, words: list[str]) -> float:
    abuse = targeted = quoted = 0.0
    for i, word in enumerate(words):
        term, is_exact = reference_match_term(model.lexicon, word)
        if term is None:
            continue
        expected_benign = model.lexicon.innocence.get(term, 0) * len(words) / 100
        weight = (
            model.lexicon.weights[term]
            / (1 + expected_benign)
            / math.sqrt(words.count(word))
        )
        before, after = words[:i][::-1][:12], words[i + 1 :][:12]
        quote_marks = [
            next((w for w in side if w in ("«", "»")), None) for side in (before, after)
        ]
        quote_discount = (
            1 if quote_marks == ["«", "»"] else 0.75 * ("said" in before[:4])
        )
        abuse += weight * (1 - quote_discount) * (1 if is_exact else 0.95)
        targeted += weight * (1 - quote_discount) * ("you" in before[:4] + after[:4])
        quoted += weight * quote_discount
    features = [1, *map(math.log1p, (abuse, targeted, quoted))]
    return 1 / (1 + math.exp(-sum(a * b for a, b in zip(features, model.coefficients))))


def test_scores_match_brute_force_reference(spark):
    weights = {
        "nitwit": 1.0,
        "nitwits": 0.4,
        "dunderhead": 0.9,
        "mooncalves": 0.5,
        "blockh*": 0.7,
    }
    model = ToxicityModel(Lexicon(weights, frozenset(["nitwik"]), {"mooncalves": 0.5}))
    variants = "nitwik niwtit nitwitsx dnuderhed moncalves moncalvs blockheaded"
    vocabulary = [
        *list(weights)[:4],
        *variants.split(),
        "you",
        "said",
        *"«»«»",
        *["calm"] * 20,
    ]
    rng = random.Random(2)
    texts = [rng.choices(vocabulary, k=rng.randrange(40)) for _ in range(300)]
    scored = model.score(make_documents_df(spark, enumerate(map(" ".join, texts))))
    expected = [reference_toxicity_score(model, words) for words in texts]
    assert [row[1] for row in values(scored, "doc_id", "toxicity")] == pytest.approx(
        expected
    )


@given(
    st.sets(st.text("aé", min_size=1, max_size=11)),
    st.lists(st.text("aéb", max_size=12)),
)
def test_levenshtein_automata_match_reference_edit_distance(terms, words):
    words += [
        variant for term in terms for variant in (term[1:], f"b{term}b", term * 40)
    ]
    words += [term[:2][::-1] + term[2:-2] + term[-2:][::-1] for term in terms]
    matches = {
        (term, index, n)
        for term, indices, edits in Trie(terms).matches(words)
        for index, n in zip(indices, edits)
    }
    assert matches == {
        (term, index, n)
        for term in terms
        for index, word in enumerate(words)
        if len(word) < 20 and (n := edit_distance(term, word)) <= allowed_edits(term)
    }


def test_long_terms_fall_back_to_exact_matching():
    long_term = "ab" * 5000
    matches = Trie([long_term, "x" * 40 + "*"]).matches(
        [long_term[1:], long_term, "x" * 50, "x" * 39]
    )
    assert [indices.tolist() for _, indices, _ in matches] == [[1], [2]]


def test_flags_misspelled_terms_but_not_quoted_terms(spark, bystanders):
    lexicon = Lexicon(
        {"nitwit": 1.0, "dunderhead": 1.0, "blockh*": 1.0}, frozenset(["nitwik"])
    )
    expected = {
        "What a NITWIT.": True,
        "such a nittwit": True,
        "itwit!": True,
        "niwtit": True,
        "n1tw1t": True,
        "n*twit": True,
        "dunderhaed—really": True,
        "blockheaded": True,
        '"Fine", nitwit, "go"': True,
        "calm " * 300_000 + "nitwit": True,
        'The sign read "you nitwit" in red.': False,
        "Il a écrit « nitwit » ici": False,
        "It says 'nitwit' there": False,
        "She called him a nitwit": False,
        "nitwik": False,
        "outwit": False,
        "": False,
        None: False,
    }
    documents = make_documents_df(spark, [(None, text) for text in expected] * 2)
    documents = documents.withColumns(bystanders | {"toxicity": F.lit("")})
    scored = ToxicityModel(lexicon).score(documents)
    assert set(bystanders) < set(scored.columns)
    assert {
        text: score >= 0.5 for text, score in values(scored, "text", "toxicity")
    } == expected


def test_second_person_pronoun_increases_score_only_within_same_document(spark):
    documents = make_documents_df(
        spark, enumerate(["hey you", "a nitwit", "you nitwit"])
    ).coalesce(1)
    scored = ToxicityModel(Lexicon({"nitwit": 0.5})).score(documents)
    assert [row[1:] for row in values(scored, "toxicity", "doc_id", "toxic_terms")] == [
        (0, []),
        (1, ["nitwit"]),
        (2, ["nitwit"]),
    ]
    assert scored.select("toxicity").distinct().count() == 3


def test_ambiguous_terms_are_discounted_by_text_length_and_repeats_are_sublinear(spark):
    lexicon = Lexicon({"nitwit": 1.0, "dolt": 1.0, "pig": 1.0}, innocence={"pig": 0.5})
    texts = [
        "calm " * 199 + "nitwit",
        "calm " * 199 + "pig",
        "dolt " * 9,
        "dolt nitwit",
    ]
    scored = ToxicityModel(lexicon).score(
        make_documents_df(spark, enumerate(texts)).coalesce(1)
    )
    assert values(scored, "doc_id", "abuse_weight") == [
        (0, 1.0),
        (1, 0.5),
        (2, 3.0),
        (3, 2.0),
    ]


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out = (
        jobs.toxicity_scores(spark, sample_dir).join(labels, "doc_id").where("held_out")
    )
    y_true, scores, y_pred = zip(*values(held_out, "toxic", "score", "predicted"))
    assert compute_roc_auc(y_true, scores) > 0.9
    assert sum(a == b for a, b in zip(y_true, y_pred)) > 0.95 * len(y_true)


def test_trained_model_recall_is_robust_to_typos(spark, data_root):
    documents, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = train_toxicity(documents, labels.where("doc_id % 4 > 0"))
    rng = random.Random(0)
    held_out = model.score(
        documents.join(labels.where("doc_id % 4 = 0"), "doc_id")
    ).toPandas()
    assert (held_out.toxicity[held_out.toxic == 0] >= 0.5).mean() < 0.01
    true_positives = held_out[(held_out.toxic == 1) & (held_out.toxicity >= 0.5)]

    def add_typo(word: str, typo_type: int) -> str:
        i = rng.randrange(len(word) - 1)
        first, second = word[i : i + 2]
        return (
            word[:i]
            + [second, f"{first}x{second}", second + first][typo_type]
            + word[i + 2 :]
        )

    # Deliberately corrupt every toxic term with one deletion, insertion or transposition.
    corrupted_rows = [
        (
            typo_type,
            " ".join(
                add_typo(w, typo_type) if w in row.toxic_terms else w for w in words
            ),
        )
        for row in true_positives.itertuples()
        for typo_type, words in enumerate([re.findall(r"\w+", row.text.lower())] * 3)
    ]
    flagged = (
        model.score(make_documents_df(spark, corrupted_rows))
        .where("toxicity >= 0.5")
        .groupBy("doc_id")
    )
    assert [
        count >= 0.9 * len(true_positives) for _, count in values(flagged.count())
    ] == [True] * 3


def test_training_keeps_all_terms_and_learns_no_stem_from_single_document(spark):
    def encode_as_letters(number: int) -> str:
        return "".join("bcdfghjklm"[int(digit)] for digit in f"{number:04d}")

    insults = [f"{encode_as_letters(number)[::-1]}q" for number in range(2500)] + [
        "x" * 40
    ]
    rng = random.Random(1)
    toxic_texts = [" ".join(rng.sample(insults, len(insults))) for _ in range(5)]
    toxic_texts[0] += (
        " "
        + " ".join(f"zzz{encode_as_letters(number)}" for number in range(50))
        + " calm" * 200_000
    )
    documents = make_documents_df(
        spark, [*enumerate(toxic_texts), (0, toxic_texts[0]), (None, None)]
    )
    labels = spark.range(5).selectExpr("id AS doc_id", "1 AS toxic")
    weights = train_toxicity(documents, labels.union(labels)).lexicon.weights
    assert set(insults) <= set(weights) and "zzz*" not in weights


def test_training_without_labels_falls_back_to_known_terms_and_priors(spark):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int")
    model = train_toxicity(
        make_documents_df(spark, {1: "text"}), labels, known_terms=["nitwit"]
    )
    assert model == ToxicityModel(Lexicon({"nitwit": 1.0}))
    assert values(model.score(make_documents_df(spark, []))) == []
