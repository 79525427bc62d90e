"""Measure how many rows each filter removes under every possible filter order.

Filtering is modeled as a cooperative game: the value of a coalition of filters is the number of
documents that fail any of them, and each step removes its filter's marginal contribution. The
game's potential (Hart and Mas-Colell, "Potential, Value, and Consistency", 1989) is computed
recursively from the coalition values. A filter's Shapley value is the potential of all filters
minus the potential without that filter.

Filter sets are represented as bitmasks. Documents are first aggregated to one count per part and
failure mask, so the cost of enumerating the orders is independent of corpus size.
"""

import json
from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.columns import (
    ASCII_WHITESPACE,
    let,
    null_to_empty,
    named_struct,
    expand_struct,
)
from gridlens.operators.joins import join_lookup
from gridlens.storage.scratch import materialize

TEXT_FILTERS = ("short", "repetitive", "shouting", "marked_up", "copied")
# The output has one row per step of each permutation: 35,280 rows per part at this limit.
MAX_FILTERS = 7
STEP_SCHEMA = "filter_order: string, step: int, earlier: int, own: int"


def evaluate_text_filters(
    documents: DataFrame,
    *passthrough_cols: Column | str,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_upper_percent: int = 3,
    symbol_pattern: str = "[#$%&*|]",
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and five filter failure flags for each document row.

    A document is ``short`` if it has fewer than ``min_words`` words, ``repetitive`` if too few of
    them are distinct, ``shouting`` if too many of its code points are A-Z, and ``marked_up`` if it
    matches ``symbol_pattern``. It is ``copied`` if a document with a smaller id has the same text
    by SHA-256, whether or not that document passes the other filters. Words are case-sensitive and
    split on ASCII whitespace.

    Text is never truncated, and null is treated as empty. Repeated rows are each evaluated and do
    not count as copies of one another. Rows with a null id are excluded from duplicate detection.
    The flags overwrite passthrough columns of the same name. Empty input returns no rows.
    """
    text = null_to_empty("text")
    n_upper = F.length(F.regexp_replace(text, "[^A-Z]+", ""))

    def compute_flags(words: Column) -> Column:
        n_words, n_distinct = (
            F.size(w).cast("bigint") for w in (words, F.array_distinct(words))
        )
        return named_struct(
            short=n_words < min_words,
            repetitive=100 * n_distinct < min_distinct_percent * n_words,
            shouting=100.0 * n_upper > float(max_upper_percent) * F.length(text),
            marked_up=text.rlike(symbol_pattern),
        )

    evaluated = materialize(
        documents.select(
            F.struct("doc_id", *passthrough_cols).alias("row"),
            let(
                F.array_remove(F.split(text, f"[{ASCII_WHITESPACE}]+"), ""),
                compute_flags,
            ).alias("verdicts"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    duplicate_groups = (
        evaluated.groupBy("digest")
        .agg(
            F.min("row.doc_id").alias("first_id"), F.max("row.doc_id").alias("last_id")
        )
        .filter("first_id < last_id")
    )
    is_duplicate = F.coalesce(F.col("row.doc_id") > F.col("first_id"), F.lit(False))
    row = F.col("row")
    for name in evaluated.schema["verdicts"].dataType.names:
        row = row.withField(name, F.col("verdicts")[name])
    joined = join_lookup(evaluated, duplicate_groups.drop("last_id"), ["digest"])
    return joined.select(row.withField("copied", is_duplicate).alias("row")).select(
        "row.*"
    )


def audit_filters(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    part: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, for filters named by one character each.

    ``kept`` rows are left after the step and ``removed`` go in it. Of those that fail its filter,
    ``redundant`` went earlier and ``unique_fails`` fail no other. Each of ``losses`` counts the
    removed rows that meet its condition. ``shapley`` is what the step's filter removes, summed over
    all orders, and ``potential`` that of the filters so far, on the same scale.

    A null condition does not hold, and a null part is a part like any other. Every row counts, also
    a repeated one. Other columns play no part, and an empty table gives no rows.
    """
    if not 0 < len(failure_conditions) <= MAX_FILTERS or any(
        len(name) != 1 for name in failure_conditions
    ):
        raise ValueError(
            f"Give 1 to {MAX_FILTERS} filters, each named by one character."
        )
    loss_conditions, full_mask = (
        loss_conditions or {},
        (1 << len(failure_conditions)) - 1,
    )
    values_df = _compute_coalition_values(
        df,
        list(failure_conditions.values()),
        part,
        [F.lit(True), *loss_conditions.values()],
    )
    removal_counts = F.col("worths")[0]
    potential = F.col("potential")
    prior_mask = F.col("earlier")
    filter_mask = F.col("own")

    def marginal_gain(values: Column, coalition: Column) -> Column:
        return values[coalition + filter_mask] - values[coalition]

    return (
        expand_struct(
            values_df,
            named_struct(
                potential=_compute_potentials(removal_counts, len(failure_conditions))
            ),
        )
        .select("*", F.inline(_enumerate_steps(list(failure_conditions))))
        .select(
            "part",
            "filter_order",
            "step",
            (F.col("n_rows") - removal_counts[prior_mask + filter_mask]).alias("kept"),
            marginal_gain(removal_counts, prior_mask).alias("removed"),
            (
                removal_counts[filter_mask] - marginal_gain(removal_counts, prior_mask)
            ).alias("redundant"),
            marginal_gain(removal_counts, full_mask - filter_mask).alias(
                "unique_fails"
            ),
            *(
                marginal_gain(F.col("worths")[i], prior_mask).alias(name)
                for i, name in enumerate(loss_conditions, 1)
            ),
            marginal_gain(potential, full_mask - filter_mask).alias("shapley"),
            potential[prior_mask + filter_mask].alias("potential"),
        )
    )


def _compute_coalition_values(
    df: DataFrame, failure_conditions: list[Column], part: Column, metrics: list[Column]
) -> DataFrame:
    """Compute ``n_rows`` and each metric's coalition values (``worths``) per part."""
    failure_mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(failure_conditions)
    )
    coalitions = F.sequence(F.lit(0), F.lit((1 << len(failure_conditions)) - 1))

    def compute_metric_values(metric_index: int) -> Column:
        def count_removed(coalition: Column) -> Column:
            failed_cells = F.filter(
                "cells", lambda cell: cell["failed"].bitwiseAND(coalition) != 0
            )
            return _total(
                F.transform(failed_cells, lambda cell: cell["counts"][metric_index])
            )

        return F.transform(coalitions, count_removed)

    return (
        df.select(
            part.alias("part"),
            failure_mask.alias("failed"),
            F.array(*metrics).alias("stakes"),
        )
        .groupBy("part", "failed")
        .agg(
            F.array(
                *(F.count_if(F.col("stakes")[i]) for i in range(len(metrics)))
            ).alias("counts")
        )
        .groupBy("part")
        .agg(
            F.sum(F.col("counts")[0]).alias("n_rows"),
            F.collect_list(F.struct("failed", "counts")).alias("cells"),
        )
        .select(
            "part",
            "n_rows",
            F.array(*map(compute_metric_values, range(len(metrics)))).alias("worths"),
        )
    )


def _compute_potentials(coalition_values: Column, n_filters: int) -> Column:
    """Compute each coalition's potential, scaled by the number of orders to keep it an integer.

    A potential is the sum of the coalition's value and its leave-one-out potentials, divided by
    its size. Subsets have smaller masks, so a single pass in mask order computes them before they
    are needed.
    """
    filter_masks = F.lit([1 << bit for bit in range(n_filters)])

    def append_potential(acc: Column, coalition: Column) -> Column:
        members = F.filter(filter_masks, lambda mask: mask.bitwiseAND(coalition) != 0)
        subset_sum = _total(
            F.transform(members, lambda member: acc[coalition - member])
        )
        total = factorial(n_filters) * coalition_values[coalition] + subset_sum
        return F.array_append(acc, F.call_function("div", total, F.size(members)))

    coalitions = F.sequence(F.lit(1), F.lit((1 << n_filters) - 1))
    return F.aggregate(coalitions, F.lit([0]).cast("array<bigint>"), append_potential)


def _enumerate_steps(names: list[str]) -> Column:
    """List the steps of every order, with prior (``earlier``) and current (``own``) filter masks."""
    steps = []
    for order in permutations(range(len(names))):
        filter_order, masks = "".join(names[bit] for bit in order), [
            1 << bit for bit in order
        ]
        steps += [
            {
                "filter_order": filter_order,
                "step": i + 1,
                "earlier": sum(masks[:i]),
                "own": mask,
            }
            for i, mask in enumerate(masks)
        ]
    return F.from_json(F.lit(json.dumps(steps)), f"array<struct<{STEP_SCHEMA}>>")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
