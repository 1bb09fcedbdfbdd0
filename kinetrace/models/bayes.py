"""Gaussian and Bernoulli naive Bayes, each fitted with a single grouped aggregation."""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml.feature import Binarizer
from pyspark.sql import Column, SparkSession

from kinetrace.models.base import LinearModel, Model, PriorModel, TrainRows, softmax
from kinetrace.models.moments import LabelMoments, feature_vector, label_moments
from kinetrace.operators.matrices import (
    Matrix,
    to_dense,
    map_matrix,
    map_values,
    row_ranges,
)
from kinetrace.session import broadcast_checked

# Fraction of the largest feature variance that is added to every variance.
VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class GaussianBayesModel(Model):
    """Gaussian naive Bayes, with an independent normal distribution per label and feature."""

    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def probabilities(self, features: Matrix) -> np.ndarray:
        # Subtract before squaring: expanding the square causes catastrophic cancellation when a variance is tiny.
        precisions = 1 / self.variances
        nonzero_columns = [np.flatnonzero(mean) for mean in self.means]
        distances = map_values(np.square, features) @ (precisions * (self.means == 0)).T
        for chunk in row_ranges(len(features), 512):
            batch = features[chunk]
            for class_no, columns in enumerate(nonzero_columns):
                deviations = to_dense(batch, columns) - self.means[class_no, columns]
                distances[chunk, class_no] += (
                    np.square(deviations) @ precisions[class_no, columns]
                )
        return softmax(
            np.log(self.priors) - (np.log(self.variances).sum(axis=1) + distances) / 2
        )


@dataclass(frozen=True)
class BernoulliBayesModel(LinearModel):
    """Bernoulli naive Bayes, linear in the indicators ``feature > 0``. Small counts make exact ties common."""

    tie_tolerance: ClassVar[float] = 1e-9

    def probabilities(self, features: Matrix) -> np.ndarray:
        return softmax(
            map_values(lambda values: values > 0, features) @ self.weights
            + self.intercepts
        )


def fit_gaussian_bayes(train: TrainRows) -> Model:
    """Fit a normal distribution per label and feature."""
    moments = train.moments
    smoothing = VARIANCE_SMOOTHING * moments.total_variances.max()
    if smoothing == 0:
        return PriorModel(train.labels, moments.priors)
    return GaussianBayesModel(
        train.labels, moments.priors, moments.means, moments.variances + smoothing
    )


def predict_feature_subsets(
    spark: SparkSession, moments: LabelMoments, subsets: np.ndarray
) -> Column:
    """Predict a label from ``features`` with Gaussian naive Bayes for each feature subset.

    ``subsets`` has one boolean mask row per subset. All models are derived from the same ``moments``.
    """
    smoothing = VARIANCE_SMOOTHING * (subsets * moments.total_variances).max(
        axis=1, initial=0
    )
    mask = (subsets & (smoothing > 0)[:, None]).T
    variances = np.where(mask, moments.variances[:, :, None] + smoothing, 1)
    log_scales = np.log(moments.priors)[:, None] - np.log(variances).sum(axis=1) / 2
    get_params = broadcast_checked(
        spark,
        (moments.labels, moments.means, mask / variances / 2, log_scales),
        "The fits",
    )

    def predict(features: np.ndarray) -> np.ndarray:
        labels, means, half_precisions, offsets = get_params()
        predictions = np.empty((len(features), offsets.shape[1]), dtype=np.int32)
        for chunk in row_ranges(len(features), 512):
            distances = [
                np.square(features[chunk] - mean) @ weights
                for mean, weights in zip(means, half_precisions)
            ]
            predictions[chunk] = labels[
                (offsets[:, None] - np.array(distances)).argmax(axis=0)
            ]
        return predictions

    return map_matrix(predict, "features", "int")


def fit_bernoulli_bayes(train: TrainRows) -> Model:
    """Estimate the per-label probability that each feature is positive, with Laplace smoothing."""
    vectors_df = train.rows.select(
        "class_no", feature_vector(train.rows).alias("vector")
    )
    moments = label_moments(
        Binarizer(inputCol="vector", outputCol="features").transform(vectors_df),
        "class_no",
    )
    counts = moments.counts[:, None]
    p_positive = (np.rint(moments.means * counts) + 1) / (counts + 2)
    intercepts = np.log(moments.priors) + np.log1p(-p_positive).sum(axis=1)
    return BernoulliBayesModel(
        train.labels, (np.log(p_positive) - np.log1p(-p_positive)).T, intercepts
    )
