"""Decision lists, learned by sequential covering with reduced-error pruning (Cohen, 1995).

A rule is a conjunction of thresholds. It is grown on two thirds of the examples that no earlier
rule covers, pruned on the held-out third, and kept only if it performs well enough there.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

# A rule's correct held-out predictions must outnumber its errors by this many standard deviations.
_MIN_EVIDENCE = 1.5


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"

    def holds(self, examples: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the records in a structured array that meet the condition."""
        return (examples[self.feature] > self.threshold) == self.above


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that each predict the positive class. Unmatched examples are negative."""

    rules: tuple[tuple[Condition, ...], ...]

    def sql(self) -> str:
        """Build a `CASE` over the features that returns the first matching rule's text, or null."""
        predicates = (" AND ".join(map(str, rule)) for rule in self.rules)
        cases = "".join(
            f"WHEN {predicate} THEN '{predicate}'\n" for predicate in predicates
        )
        return f"CASE\n{cases}END" if cases else "string(NULL)"


def _round_between(low: float, high: float) -> float:
    """Return the shortest decimal in the middle half of the interval, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in count(1))
    threshold = next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )
    return threshold if threshold < high else float(low)


def _find_best_condition(
    examples: np.ndarray, positive: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain, or None if no gain is positive."""
    best, best_gain = None, 1e-9
    for feature in examples.dtype.names:
        order = np.argsort(examples[feature], kind="stable")
        values = examples[feature][order]
        splits = np.flatnonzero(values[1:] > values[:-1])
        if not len(splits):
            continue
        positives_below = np.cumsum(positive[order])[splits]
        sides = (False, positives_below, splits + 1), (
            True,
            positive.sum() - positives_below,
            len(values) - splits - 1,
        )
        for above, n_positive, n_covered in sides:
            gains = n_positive * np.log2(
                np.maximum(n_positive, 1) / n_covered / positive.mean()
            )
            if gains.max() > best_gain:
                split = splits[gains.argmax()]
                best_gain = gains.max()
                best = Condition(
                    feature, above, _round_between(values[split], values[split + 1])
                )
    return best


def _grow_rule(examples: np.ndarray, positive: np.ndarray) -> list[Condition]:
    rule = []
    while positive.any() and (condition := _find_best_condition(examples, positive)):
        rule.append(condition)
        covered = condition.holds(examples)
        examples = examples[covered]
        positive = positive[covered]
    return rule


def _prune_rule(
    rule: list[Condition], examples: np.ndarray, positive: np.ndarray
) -> list[Condition]:
    """Return the shortest rule prefix that maximises true positives minus false positives.

    Only prefixes that meet `_MIN_EVIDENCE` qualify. If none do, return an empty list.
    """
    best_prefix = []
    best_margin = 0
    covered = np.ones(len(examples), bool)
    for length, condition in enumerate(rule, 1):
        covered &= condition.holds(examples)
        margin = 2 * positive[covered].sum() - covered.sum()
        if margin > best_margin and margin >= _MIN_EVIDENCE * np.sqrt(covered.sum()):
            best_prefix, best_margin = rule[:length], margin
    return best_prefix


def learn_decision_list(
    features: Sequence[str],
    rows: Sequence[Sequence[float]],
    labels: Sequence[bool],
    patience: int = 3,
    seed: int = 0,
) -> DecisionList:
    """Learn rules until all positives are covered or `patience` consecutive rules are rejected."""
    examples = np.array(list(map(tuple, rows)), [(name, float) for name in features])
    positive = np.array(labels, bool)
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while positive.any() and failures < patience:
        grow_mask = rng.permutation(len(examples)) % 3 > 0
        rule = _grow_rule(examples[grow_mask], positive[grow_mask])
        if rule := _prune_rule(rule, examples[~grow_mask], positive[~grow_mask]):
            # Keep only the last threshold per feature and direction, as it is the tightest.
            rules.append(
                tuple({(cond.feature, cond.above): cond for cond in rule}.values())
            )
            uncovered = ~np.all(
                [condition.holds(examples) for condition in rule], axis=0
            )
            examples, positive = examples[uncovered], positive[uncovered]
        failures = 0 if rule else failures + 1
    return DecisionList(tuple(rules))
