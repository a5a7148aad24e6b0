"""Decision lists of threshold rules, learned by sequential covering.

Rules are grown and pruned as in Cohen, "Fast Effective Rule Induction" (1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a struct column or a mapping of arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of at least one condition."""

    conditions: tuple[Condition, ...]

    def covers(self, statistics):
        """Evaluate the rule on a struct column or a mapping of arrays."""
        covered = self.conditions[0].holds(statistics)
        for condition in self.conditions[1:]:
            covered = covered & condition.holds(statistics)
        return covered

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(statistics), str(rule))
    return case_expr


def _round_number_between(low: float, high: float) -> float:
    """Return a number with few significant digits from the middle half of ``[low, high)``."""
    for digits in range(1, 18):
        rounded = float(f"{(low + high) / 2:.{digits}g}")
        if abs(2 * rounded - low - high) <= (high - low) / 2 and rounded < high:
            return rounded
    return float(low)


def _find_best_condition(
    examples: Examples, labels: np.ndarray, indices: np.ndarray
) -> Condition | None:
    """Return the condition with the highest positive FOIL gain on the given rows, or None."""
    best_condition, best_gain = None, 1e-9
    for statistic, column in examples.items():
        order = indices[np.argsort(column[indices], kind="stable")]
        values = column[order]
        cum_positives = np.cumsum(labels[order])
        splits = np.flatnonzero(values[1:] > values[:-1])
        sides = (False, cum_positives[splits], splits + 1), (
            True,
            cum_positives[-1] - cum_positives[splits],
            len(indices) - splits - 1,
        )
        for above, true_positives, n_covered in sides:
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1)
                / n_covered
                * len(indices)
                / cum_positives[-1]
            )
            if gains.max(initial=0) > best_gain:
                best_gain = gains.max()
                split = splits[gains.argmax()]
                best_condition = Condition(
                    statistic, above, _round_number_between(*values[split : split + 2])
                )
    return best_condition


def _grow_rule(
    examples: Examples, labels: np.ndarray, indices: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until only positives are covered or no condition has any gain."""
    conditions = []
    while labels[indices].any() and (
        condition := _find_best_condition(examples, labels, indices)
    ):
        conditions.append(condition)
        indices = indices[condition.holds(examples)[indices]]
    return conditions


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    labels: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule:
    """Return the shortest prefix of ``conditions`` with the best smoothed holdout precision."""

    def smoothed_precision(rule: Rule) -> float:
        covered = rule.covers(examples) & holdout_mask
        return (labels[covered].sum() + 1) / (covered.sum() + 2)

    prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    return max(prefixes, key=smoothed_precision)


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> tuple[Rule, ...]:
    """Learn rules that cover the positive examples, fitting each on the rows not yet covered.

    Every third row is held out for pruning and the rest are used for growing, so the input should
    be shuffled. Learning stops at the first rule that has precision below ``min_precision``, covers
    fewer than ``min_support`` positives, or has an error rate above 50% on the holdout set.
    """
    rules = []
    remaining = np.ones(len(labels), bool)
    holdout_mask = np.arange(len(labels)) % 3 == 2
    while conditions := _grow_rule(
        examples, labels, np.flatnonzero(remaining & ~holdout_mask)
    ):
        rule = _prune_rule(conditions, examples, labels, remaining & holdout_mask)
        covered = rule.covers(examples) & remaining
        holdout_labels = labels[covered & holdout_mask]
        min_positives = max(min_support, min_precision * covered.sum())
        if labels[covered].sum() < min_positives or 2 * holdout_labels.sum() < len(
            holdout_labels
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return tuple(rules)
