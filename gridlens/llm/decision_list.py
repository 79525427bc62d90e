"""Ordered threshold rules, learned by sequential covering and applied as a Spark expression.

The learner follows Cohen, "Fast Effective Rule Induction" (1995): grow a conjunction by
information gain on two thirds of the examples, prune it on the holdout third, remove the covered
examples and repeat.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A condition of the form ``statistic > value`` or ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or Spark column of the statistic."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value!r}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. The first rule whose conditions all hold applies."""

    rules: tuple[Rule, ...] = ()

    def describe(self) -> list[str]:
        """Return each rule as a SQL predicate string."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_match(self) -> Column:
        """Build a CASE expression returning the first matching rule's description, or null."""
        case_expr = F.when(F.lit(False), "")
        for rule, description in zip(self.rules, self.describe()):
            conditions = (
                threshold.holds(F.col(threshold.statistic)) for threshold in rule
            )
            case_expr = case_expr.when(reduce(and_, conditions), description)
        return case_expr


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn a decision list that matches the positive examples.

    Each rule must cover at least ``min_support`` previously uncovered positives with a precision of
    at least ``min_precision``. The list is empty unless both classes are present.
    """
    rules, remaining = [], np.arange(len(labels))
    while labels[remaining].any() and not labels[remaining].all():
        for fold in range(3):
            rule = _grow_and_prune_rule(
                examples, labels, remaining, fold, min_precision
            )
            covered = _filter_covered_rows(rule, examples, remaining)
            if rule and labels[covered].sum() >= max(
                min_support, min_precision * len(covered)
            ):
                break
        else:
            break
        rules.append(rule)
        remaining = np.setdiff1d(remaining, covered)
    return DecisionList(tuple(rules))


def _filter_covered_rows(
    rule: Rule, examples: Examples, rows: np.ndarray
) -> np.ndarray:
    for threshold in rule:
        rows = rows[threshold.holds(examples[threshold.statistic][rows])]
    return rows


def _grow_and_prune_rule(
    examples: Examples,
    labels: np.ndarray,
    rows: np.ndarray,
    fold: int,
    min_precision: float,
) -> Rule:
    """Grow a rule, then prune it to the shortest prefix that scores best on the holdout third.

    A threshold is kept only if the examples it excludes have a precision below ``min_precision``.
    """
    sorted_rows = rows[np.argsort(labels[rows], kind="stable")]
    holdout_rows = sorted_rows[fold::3]
    full_rule = _grow(examples, labels, np.setdiff1d(rows, holdout_rows))

    def score_rule(rule: Rule) -> float:
        covered_labels = labels[_filter_covered_rows(rule, examples, holdout_rows)]
        return covered_labels.sum() - min_precision * len(covered_labels)

    return max(
        (full_rule[: n + 1] for n in range(len(full_rule))), key=score_rule, default=()
    )


def _grow(examples: Examples, labels: np.ndarray, rows: np.ndarray) -> Rule:
    rule: Rule = ()
    while labels[rows].any() and not labels[rows].all():
        candidates = [
            candidate
            for name, values in examples.items()
            for above in (True, False)
            if (candidate := _best_threshold(name, above, values[rows], labels[rows]))
        ]
        if not candidates:
            break
        _, threshold = max(candidates, key=lambda candidate: candidate[0])
        rule, rows = (*rule, threshold), _filter_covered_rows(
            (threshold,), examples, rows
        )
    return rule


def _best_threshold(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Threshold] | None:
    """Return the gain and threshold of the best split, or None if no split has a positive gain.

    A split close to the negatives causes false positives on unseen data, so the gain is boosted by
    up to 2x when the gap at the split is wide relative to the negatives' standard deviation.
    """
    negative_std = values[~labels].std()
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    gaps = np.abs(values[splits + 1] - values[splits])
    gains = true_positives[splits] * np.log(
        true_positives[splits] / (splits + 1) / labels.mean()
    )
    gains *= 1 + gaps / (gaps + negative_std)
    if not len(splits) or gains.max() <= 0:
        return None
    split = splits[gains.argmax()]
    return gains.max(), Threshold(
        name, above, _rounded_midpoint(*sorted(values[split : split + 2].tolist()))
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )
