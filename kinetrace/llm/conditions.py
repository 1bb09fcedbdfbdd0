"""Threshold conditions on text statistics and their conjunctions, shared by both quality models."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from kinetrace.llm.text_statistics import FEATURES


class Condition(NamedTuple):
    """The predicate ``feature >= threshold`` if ``at_least`` is true, otherwise ``feature < threshold``."""

    feature: str
    at_least: bool
    threshold: float

    @property
    def operator(self) -> str:
        return ">=" if self.at_least else "<"


Conjunction = tuple[Condition, ...]


def simplify_conjunction(conditions: Iterable[Condition]) -> Conjunction:
    """Keep only the tightest lower and upper bound for each feature, in a deterministic order."""
    loosest_first = sorted(
        conditions,
        key=lambda cond: cond.threshold if cond.at_least else -cond.threshold,
    )
    return tuple(
        sorted({(cond.feature, cond.at_least): cond for cond in loosest_first}.values())
    )


def describe(conjunction: Conjunction) -> str:
    """Format a conjunction as a human-readable string."""
    return " and ".join(
        f"{cond.feature} {cond.operator} {cond.threshold:g}" for cond in conjunction
    )


def conjunction_to_column(conjunction: Conjunction) -> Column:
    """Convert a conjunction to a predicate on the ``with_statistics`` columns. An empty conjunction is true."""
    predicates = (
        f"{FEATURES[cond.feature]} {cond.operator} {float(cond.threshold)!r}D"
        for cond in conjunction
    )
    return expr(" AND ".join(predicates) or "true")


def choose_threshold(low: float, high: float) -> float:
    """Choose a threshold in ``(low, high]`` that is near the midpoint and has few significant digits."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if low < value and abs(value - midpoint) <= (high - low) / 4
        ),
        high,
    )
