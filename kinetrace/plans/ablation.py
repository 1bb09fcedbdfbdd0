"""Ablation of movement channels, measuring their contribution to Gaussian naive Bayes identification.

The model is fitted once. Every feature subset reuses that fit, and all candidate subsets
are scored in a single pass.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, posexplode_outer

from kinetrace.models.bayes import predict_feature_subsets
from kinetrace.models.moments import LabelMoments, label_moments
from kinetrace.operators.frames import local_table
from kinetrace.operators.splits import HELD_OUT, TEST, TRAIN, TrainingSet
from kinetrace.plans.training_sets import prepare_training_set
from kinetrace.study import HEIGHT_MARKER, MOVEMENT


def channel_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure accuracy without each channel, without ``height`` features, and with all features (``none``)."""
    dataset = prepare_training_set(spark, data_dir, MOVEMENT)
    moments = label_moments(dataset.split(TRAIN))
    names = dataset.feature_names
    subsets = {channel: ~mask for channel, mask in channel_flags(names).items()}
    subsets["height"] = np.array(
        [HEIGHT_MARKER not in name for name in names], dtype=bool
    )
    subsets["none"] = np.ones(len(names), dtype=bool)
    correct_counts = _count_correct(dataset, moments, subsets)
    sizes = dataset.split_sizes()

    def compute_accuracy(removed: str, split: str) -> float | None:
        return (
            correct_counts[removed, split] / sizes[split]
            if sizes[split] and sizes[TRAIN]
            else None
        )

    rows = [
        (
            removed,
            int(feature_mask.sum()),
            *(compute_accuracy(removed, split) for split in HELD_OUT),
        )
        for removed, feature_mask in subsets.items()
    ]
    schema = (
        "removed string, feature_count int, accuracy_test double, accuracy_fast double"
    )
    return local_table(spark, rows, schema)


def greedy_channel_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop the channel whose removal gives the fewest correct test predictions."""
    dataset = prepare_training_set(spark, data_dir, MOVEMENT)
    moments = label_moments(dataset.split(TRAIN))
    remaining = channel_flags(dataset.feature_names)
    selected = np.ones(len(dataset.feature_names), dtype=bool)
    steps = []
    while len(remaining) > 1:
        candidates = {channel: selected & ~mask for channel, mask in remaining.items()}
        correct = _count_correct(dataset, moments, candidates)
        _, removed = min((correct[channel, TEST], channel) for channel in remaining)
        selected &= ~remaining.pop(removed)
        steps.append(
            (
                len(steps) + 1,
                removed,
                int(selected.sum()),
                *(correct[removed, split] for split in HELD_OUT),
            )
        )
    schema = "round_no int, removed string, feature_count int, correct_test bigint, correct_fast bigint"
    return local_table(spark, steps, schema)


def channel_of(feature: str) -> str:
    """Return the source column of a movement feature."""
    categories = (
        name for name in MOVEMENT.categories if feature.startswith(f"{name}_")
    )
    return next(categories, feature.rpartition("_")[0] or feature)


def channel_flags(feature_names: list[str]) -> dict[str, np.ndarray]:
    """Map each channel to a boolean mask of its features."""
    channels = [channel_of(name) for name in feature_names]
    return {channel: np.array(channels) == channel for channel in sorted(set(channels))}


def _count_correct(
    dataset: TrainingSet, moments: LabelMoments, subsets: Mapping[str, np.ndarray]
) -> Counter[tuple[str, str]]:
    """Count correct predictions by feature subset name and held-out split."""
    if not len(moments.labels):
        return Counter()
    names = list(subsets)
    predictions = predict_feature_subsets(
        dataset.rows.sparkSession, moments, np.array(list(subsets.values()))
    )
    counts_df = (
        dataset.split(*HELD_OUT)
        .select("split", "label", posexplode_outer(predictions))
        .groupBy("pos", "split")
        .agg(count_if(col("col") == col("label")))
    )
    return Counter(
        {
            (names[position], split): count
            for position, split, count in counts_df.collect()
        }
    )
