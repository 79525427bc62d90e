"""Tests for text statistics against a reference, and for learned rules on held-out documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from gridlens.llm import quality
from gridlens.llm.decision_list import DecisionList, Threshold, learn_rules
from gridlens.llm.tables import read_text_table
from tests.llm import plain
from tests.llm.plain import make_documents_df
from tests.support import values

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_statistics_match_reference(spark, bystanders):
    rng = random.Random(6)
    eight_words = "a b c d e f g h "
    texts = [
        *plain.EDGE_CASE_TEXTS * 2,
        eight_words,
        "x " * 9,
        eight_words + plain.make_random_text(rng, 40) + "\r\n" + eight_words + "i",
        "#a *\n \n \n#a *\n#a * \n|<>$%&\n#a *",
        "a b c\x85d",
        plain.make_random_text(rng, 150_000, vocabulary=5),
    ]
    documents = make_documents_df(spark, enumerate(texts)).withColumns(
        bystanders | {"kept": F.lit(7)}
    )
    result_df = quality.evaluate_quality(documents, DecisionList())
    assert set(bystanders) < set(result_df.columns)
    expected = [
        (doc_id, *plain.reference_text_counts(text))
        for doc_id, text in enumerate(texts)
    ]
    assert values(result_df, "doc_id", *COUNT_COLUMNS, "kept") == [
        (*row, not row[-1]) for row in expected
    ]


def test_recovers_known_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    examples = {name: rng.uniform(size=4000) for name in "abcd"}
    true_labels = ((examples["a"] > 0.7) & (examples["b"] <= 0.4)) | (
        examples["c"] > 0.9
    )
    model = learn_rules(examples, true_labels ^ (rng.uniform(size=4000) < 0.02))
    matches = [
        np.all([t.holds(examples[t.statistic]) for t in rule], 0)
        for rule in model.rules
    ]
    assert (np.any(matches, 0) == true_labels).mean() > 0.99
    assert len(model.rules) <= 4


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(((Threshold("id", True, 1.5),), (Threshold("id", True, 0.5),)))
    result_df = spark.range(3).select("id", rules.first_match())
    assert values(result_df) == [(0, None), (1, "id > 0.5"), (2, "id > 1.5")]


def test_learned_rules_generalise_to_held_out_documents(spark, sample_dir):
    documents, labels = (
        read_text_table(spark, sample_dir, n) for n in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(documents, labels.filter("doc_id % 2 = 0"))
    held_out_df = quality.evaluate_quality(
        documents.join(labels.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    rows = values(held_out_df.filter("n_words >= 20"), "quality", "kept")
    assert np.mean([label == predicted for label, predicted in rows]) > 0.97


def test_rule_evaluation_matches_reference(spark, sample_dir):
    documents, labels = (
        read_text_table(spark, sample_dir, n) for n in ("documents", "labels")
    )
    model = quality.learn_quality_rules(documents, labels)
    assert model.rules
    for row in quality.evaluate_quality(documents, model).collect():
        matched_rules = [
            description
            for rule, description in zip(model.rules, model.describe())
            if all((row[cond.statistic] > cond.value) == cond.above for cond in rule)
        ]
        base_failed = plain.reference_text_counts(row.text)[-1]
        assert row.rejected_by == next(iter(matched_rules), None)
        assert row.kept == (not base_failed and not matched_rules)


def test_invalid_labels_and_empty_input_produce_no_rules(spark):
    rows = [(1, None), (2, 0), (2, 1), (None, 0), (3, 1), (3, 1), (9, 0)]
    labels = spark.createDataFrame(rows, "doc_id bigint, quality int")
    for texts in ([], [(1, "a"), (2, "b"), (3, None), (3, "c"), (None, "d")]):
        rules = quality.learn_quality_rules(make_documents_df(spark, texts), labels)
        assert rules == DecisionList()
        assert quality.evaluate_quality(
            make_documents_df(spark, texts), rules
        ).count() == len(texts)
