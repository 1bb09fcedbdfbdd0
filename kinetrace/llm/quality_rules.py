"""A decision list that rejects low-quality documents, learned by sequential covering.

Rules are grown by information gain and pruned on a separate pruning set, as in IREP (Fürnkranz and
Widmer, 1994; Cohen, 1995). Every step is a Spark aggregation over all labelled rows, and no Python
runs on the executors.
"""

import math
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    log2,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from kinetrace.llm.conditions import (
    Condition,
    Conjunction,
    describe,
    conjunction_to_column,
    simplify_conjunction,
    choose_threshold,
)
from kinetrace.llm.corpus import read_documents, read_quality_labels, clean_labels
from kinetrace.llm.scratch import materialise
from kinetrace.llm.text_statistics import FEATURES, with_statistics


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. A document is rejected by the first rule it matches, and kept if it matches none."""

    rules: tuple[Conjunction, ...]

    def rejected_by(self) -> Column:
        """Build a ``CASE WHEN`` over the statistics that returns the first matching rule's description, or null."""
        reason = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            reason = reason.when(conjunction_to_column(rule), describe(rule))
        return reason


def learn_decision_list(
    labelled: DataFrame,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules from materialised rows with ``doc_id``, text statistics and a ``label``, where 0 is bad.

    Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third.
    It must cover at least ``min_support`` bad rows with a precision of at least ``min_precision``.
    Learning stops when pruning yields no such rule. The list is empty unless both classes are present.

    Ties in gain go to the condition with the widest relative gap at its split, then to the feature
    whose name sorts last. Ties in pruning go to the shortest rule.
    """
    rules: list[Conjunction] = []
    uncovered = labelled.withColumn("prunes", pmod(xxhash64("doc_id"), lit(3)) == 0)
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(uncovered.where(~col("prunes")), max_conditions)
        rule = unpruned_rule and _prune_rule(
            uncovered, unpruned_rule, min_precision, min_support
        )
        if not rule:
            break
        rules.append(simplify_conjunction(rule))
        uncovered = uncovered.where(~conjunction_to_column(rule))
    return DecisionList(tuple(rules))


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by`` to a DataFrame of text statistics.

    A text fails the base rule if it has fewer than ten words (including null and empty texts) or more than
    20% of its words are in repeated windows. It is kept if it passes the base rule and matches no learned rule.
    """
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    reason = rules.rejected_by()
    is_kept = ~base_failed & reason.isNull()
    return statistics.withColumns(
        {"base_failed": base_failed, "kept": is_kept, "rejected_by": reason}
    )


def screen_by_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from ``labels`` and return each row's ``doc_id``, statistics and rule results.

    Texts are read once, and other columns are dropped. With no labels, only the base rule applies.
    Duplicate rows each count in training and get the same result. Empty input returns no rows.
    """
    statistics = materialise(
        with_statistics(docs.select("doc_id", "text")).drop("text"), "text-statistics"
    )
    labelled = statistics.join(clean_labels(labels), "doc_id")
    return apply_quality_rules(
        statistics, learn_decision_list(materialise(labelled, "labelled-statistics"))
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base text counts, whether it is kept, and the rule that rejected it, if any."""
    screened = screen_by_rules(
        read_documents(spark, data_dir), read_quality_labels(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return screened.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def _grow_rule(df: DataFrame, max_conditions: int) -> Conjunction:
    """Greedily add the highest-gain condition until the rule covers no good rows or no condition has positive gain."""
    rule: Conjunction = ()
    while len(rule) < max_conditions:
        candidates = _candidates(
            _compute_histograms(df.where(conjunction_to_column(rule)))
        )
        if not candidates:
            break
        *_, condition, n_good_covered = max(candidates)
        rule += (condition,)
        if n_good_covered == 0:
            break
    return rule


def _compute_histograms(df: DataFrame) -> list[Row]:
    """Count bad and good rows per feature and log-scale bin. Eight bins per doubling gives under 500 per feature."""
    values = df.select(
        "label",
        posexplode(array(*map(expr, FEATURES.values()))).alias("feature", "value"),
    )
    bins = values.groupBy("feature", floor(log2("value") * 8)).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count_if(col("label") == 0).alias("bad"),
        count_if(col("label") == 1).alias("good"),
    )
    return sorted(bins.collect(), key=lambda row: (row.feature, row.low))


def _candidates(histograms: list[Row]) -> list[tuple[float, float, Condition, int]]:
    """Return (gain, relative gap at the split, condition, good rows covered) for each condition with positive gain."""
    candidates, feature_names = [], list(FEATURES)
    for feature, feature_rows in groupby(histograms, lambda row: row.feature):
        bins = list(feature_rows)
        total_bad = sum(row.bad for row in bins)
        total_good = sum(row.good for row in bins)
        bad_below = good_below = 0
        for lower_bin, upper_bin in pairwise(bins):
            bad_below = bad_below + lower_bin.bad
            good_below = good_below + lower_bin.good
            branches = (
                (False, bad_below, good_below),
                (True, total_bad - bad_below, total_good - good_below),
            )
            for at_least, n_bad, n_good in branches:
                if n_bad * total_good > n_good * total_bad:
                    gain = n_bad * math.log2(
                        n_bad / (n_bad + n_good) * (total_bad + total_good) / total_bad
                    )
                    condition = Condition(
                        feature_names[feature],
                        at_least,
                        choose_threshold(lower_bin.high, upper_bin.low),
                    )
                    candidates.append(
                        (gain, 1 - lower_bin.high / upper_bin.low, condition, n_good)
                    )
    return candidates


def _prune_rule(
    df: DataFrame, rule: Conjunction, min_precision: float, min_support: int
) -> Conjunction:
    """Return the prefix of ``rule`` with the lowest pruning-set error among those with enough support and precision.

    If none of them covers more bad than good rows in the pruning set, fall back to the full rule,
    or to an empty rule if the full rule lacks support or precision.
    """
    match_depth = lit(len(rule))
    for i in reversed(range(len(rule))):
        match_depth = when(
            conjunction_to_column(rule[i : i + 1]), match_depth
        ).otherwise(i)
    group_counts = (
        df.groupBy(match_depth.alias("depth"), "prunes", "label")
        .agg(count("*").alias("rows"))
        .collect()
    )

    def count_covered(length: int, label: int, pruning_only: bool = False) -> int:
        matching = (
            group
            for group in group_counts
            if group.depth >= length and group.label == label
        )
        return sum(group.rows for group in matching if group.prunes or not pruning_only)

    def meets_thresholds(length: int) -> bool:
        n_bad = count_covered(length, 0)
        n_good = count_covered(length, 1)
        return n_bad >= min_support and n_bad >= min_precision * (n_bad + n_good)

    valid_lengths = filter(meets_thresholds, range(1, len(rule) + 1))
    scores = {
        length: count_covered(length, 0, True) - count_covered(length, 1, True)
        for length in valid_lengths
    }
    best_length = (
        max(scores, key=scores.get)
        if max(scores.values(), default=0) > 0
        else len(rule)
    )
    return rule[:best_length] if best_length in scores else ()
