"""Tests for the filter audit against a brute-force reference, and for text filter edge cases."""

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from gridlens.llm.filter_audit import TEXT_FILTERS, audit_filters, evaluate_text_filters
from tests.llm.plain import make_documents_df
from tests.support import values


def brute_force_audit(rows: list[tuple[str, bool]], names: str) -> list[tuple]:
    """Audit (failed filters, is_good) rows by applying the filters in every possible order."""
    steps, shapley = [], Counter()
    for order in permutations(names):
        remaining = rows
        for step, name in enumerate(order, 1):
            removed = [is_good for failed, is_good in remaining if name in failed]
            remaining = [row for row in remaining if name not in row[0]]
            redundant = sum(name in failed for failed, _ in rows) - len(removed)
            unique = sum(failed == name for failed, _ in rows)
            counts = (
                len(remaining),
                len(removed),
                redundant,
                unique,
                removed.count(True),
            )
            steps.append(("".join(order), step, *counts))
            shapley[name] += len(removed)
    return [
        (order, step, *counts, shapley[order[step - 1]])
        for order, step, *counts in steps
    ]


@pytest.mark.parametrize("names", ["A", "ABCDE"])
def test_audit_matches_brute_force(spark, bystanders, names):
    rng = random.Random(3)
    groups = {
        group: [
            (
                "".join(name for name in names if rng.random() < 0.3),
                rng.choice([True, False, None]),
            )
            for _ in range(size)
        ]
        for group, size in [(None, 1), ("", 30), ("en", 300)]
    }
    rows = [(group, *row) for group, members in groups.items() for row in members]
    df = spark.createDataFrame(rows, "step string, failed string, kept boolean")
    failures = {name: F.when(F.col("failed").contains(name), True) for name in names}
    audit_df = audit_filters(
        df.withColumns(bystanders), failures, df.step, {"lost": df.kept}
    )
    actual = values(audit_df)
    assert [row[:-1] for row in actual] == [
        (group, *row)
        for group, members in groups.items()
        for row in brute_force_audit(members, names)
    ]
    # A row that fails k of a coalition's filters adds 1 + 1/2 + ... + 1/k to its potential.
    n_orders = len(set(permutations(names)))
    for group, order, step, *_, potential in actual[::7]:
        overlaps = (len(set(failed) & set(order[:step])) for failed, _ in groups[group])
        assert potential == sum(
            Fraction(n_orders, n + 1) for k in overlaps for n in range(k)
        )


def test_text_filters_handle_thresholds_and_edge_cases(spark, bystanders, either_size):
    def make_text(n_words: int) -> str:
        return "\x0b".join(map(str, range(n_words)))

    cases = [
        (None, "a", "short"),
        (1, None, "short"),
        (2, "", "short copied"),
        (3, make_text(199) + "\u00a0more", "short"),
        (4, make_text(200), ""),
        (4, make_text(200), ""),
        (5, make_text(200), "copied"),
        (6, "a", "short"),
        (7, "a a", "short"),
        (8, "a a a", "short repetitive"),
        (9, "ABC" + "É😀" * 48 + "x", "short"),
        (10, "ABC" + "É😀" * 48, "short shouting"),
        (11, make_text(100_000) + "|", "marked_up"),
    ]
    documents = make_documents_df(spark, cases).withColumns(
        bystanders | {"short": F.lit("own")}
    )
    flags_df = evaluate_text_filters(documents, "short", "position")
    assert values(flags_df, "doc_id", "position", *TEXT_FILTERS) == [
        (doc_id, "position", *(name in failed.split() for name in TEXT_FILTERS))
        for doc_id, _, failed in cases
    ]


def test_audit_handles_empty_input_and_rejects_long_filter_names(spark):
    flags_df = evaluate_text_filters(make_documents_df(spark, []))
    assert values(audit_filters(flags_df, {"A": flags_df.short}, F.lit("all"))) == []
    with pytest.raises(ValueError, match="one character"):
        audit_filters(flags_df, {"short": flags_df.short}, F.lit("all"))
