"""Quality filtering using text statistics, two fixed rules, and rules learned from labels."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.columns import (
    ASCII_WHITESPACE,
    labelled_sample,
    let,
    null_to_empty,
    named_struct,
    expand_struct,
)
from gridlens.llm.decision_list import DecisionList, learn_rules

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Statistics available as features for learned rules.
RULE_STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "symbols_per_word",
    "punctuation_per_word",
    "upper_share",
    "digit_share",
    "word_variety",
    "stutter_share",
    "repeat_word_share",
    "dup_line_share",
)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add counts computed over the full text, and the ``RULE_STATISTICS`` derived from them.

    Words are split on ASCII whitespace. ``word_chars`` counts code points in words, ``n_symbols``
    counts the characters ``#*$%&|<>``, and ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by any n-gram of ``REPEAT_WINDOW`` words
    that occurs more than once in the text. All statistics are zero for null and empty texts.
    """
    text = null_to_empty("text")
    parts = named_struct(
        words=F.array_remove(F.split(text, f"[{ASCII_WHITESPACE}]+"), ""),
        lines=F.filter(
            F.split(text, "\n"),
            lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE)) != "",
        ),
        # Few characters remain after this replacement, so counting each character class is cheap.
        marks=F.regexp_replace(text, rf"[a-z{ASCII_WHITESPACE}\p{{Ll}}\p{{Lo}}]+", ""),
    )
    counts = let(
        parts, lambda part: _compute_counts(part["words"], part["lines"], part["marks"])
    )
    return expand_struct(documents, let(counts, _compute_statistics))


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents similar to those whose ``labels.quality`` is 0.

    Rules are fitted on the statistics of at most ``max_examples`` labelled documents. Null labels
    are ignored, and no rules are learned unless both classes are present.
    """
    sample = with_statistics(
        labelled_sample(documents, labels, "quality", max_examples)
    )
    rows = sorted(sample.select("doc_id", "label", *RULE_STATISTICS).collect())
    features = {
        name: np.array([row[name] for row in rows], float) for name in RULE_STATISTICS
    }
    return learn_rules(features, np.array([row.label == 0 for row in rows], bool))


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add text statistics, ``base_failed``, ``rejected_by`` and ``kept``, without a shuffle.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or more than ``MAX_REPEAT_PERCENT`` percent repeated words. ``rejected_by`` is the first
    matching learned rule. A document is kept if it passes both checks. Rows are evaluated
    independently and without truncation, including duplicates and rows with null ids. Existing
    output columns are overwritten, and empty input returns no rows.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    matched_rule = rules.first_match()
    return with_statistics(documents).withColumns(
        {
            "base_failed": base_failed,
            "rejected_by": matched_rule,
            "kept": ~base_failed & matched_rule.isNull(),
        }
    )


def _compute_counts(words: Column, lines: Column, remaining_chars: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_symbols": F.regexp_count(remaining_chars, F.lit("[#*$%&|<>]")),
        "n_punctuation": F.regexp_count(remaining_chars, F.lit(r"\p{P}")),
        "n_upper": F.regexp_count(remaining_chars, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(remaining_chars, F.lit(r"\p{Nd}")),
    }
    return named_struct(
        **{name: count.cast("bigint") for name, count in counts.items()}
    )


def _compute_statistics(counts: Column) -> Column:
    def safe_divide(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    output_counts = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return named_struct(
        **{name: counts[name] for name in output_counts},
        mean_word_length=safe_divide("word_chars", "n_words"),
        words_per_line=safe_divide("n_words", "n_lines"),
        symbols_per_word=safe_divide("n_symbols", "n_words"),
        punctuation_per_word=safe_divide("n_punctuation", "n_words"),
        upper_share=safe_divide("n_upper", "word_chars"),
        digit_share=safe_divide("n_digits", "word_chars"),
        # Use logarithms, since the raw type-token ratio falls with length even for good texts.
        word_variety=F.log1p(counts["n_distinct_words"]) / F.log(counts["n_words"] + 2),
        stutter_share=safe_divide("n_stutters", "n_words"),
        repeat_word_share=safe_divide("n_repeat_words", "n_words"),
        dup_line_share=safe_divide("n_dup_lines", "n_lines"),
    )


def _count_repeated_words(words: Column) -> Column:
    def build_window(start: Column) -> Column:
        # Avoid slice, which would copy the whole array for every window.
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_words_in_repeats(windows: Column) -> Column:
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        indexed = F.transform(
            windows, lambda window, start: named_struct(words=window, start=start)
        )
        starts = let(F.sort_array(indexed), _find_repeated_starts)
        return F.when(has_repeats, let(starts, _count_covered_words)).otherwise(0)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_window
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(windows, count_words_in_repeats)
    ).otherwise(0)


def _find_repeated_starts(sorted_windows: Column) -> Column:
    def has_duplicate(window: Column, i: Column) -> Column:
        prev_window = F.get(sorted_windows, i - 1)
        next_window = F.get(sorted_windows, i + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``, counting overlaps once."""
    covered_lengths = F.transform(
        starts,
        lambda start, i: F.least(F.lit(REPEAT_WINDOW), F.get(starts, i + 1) - start),
    )
    return F.aggregate(covered_lengths, F.lit(0), lambda total, n: total + n)
