"""Linear and quadratic discriminant analysis, with the covariance matrices factorised on the executors.

Each factor has at most as many rows as its label has training rows, and covers only the features that label uses.
With thousands of features, the cost therefore scales with the training data instead of a square matrix per label.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from kinetrace.models.base import Model, TrainRows, softmax
from kinetrace.models.scatter import map_scatter_roots, strips_of
from kinetrace.operators.frames import union_all
from kinetrace.operators.matrices import Matrix, to_dense, map_matrix, map_values
from kinetrace.session import (
    MAX_BROADCAST_BYTES,
    SharedBroadcast,
    broadcast_checked,
    get_setting,
)
from kinetrace.sources.storage import materialise, scratch_tables

# Eigenvalues of the shared covariance at or below this fraction of the largest are treated as zero.
EIGENVALUE_CUTOFF = 1e-10

# Added to the diagonal of each label's covariance to keep it invertible for labels with few rows.
DIAGONAL_LOADING = 1e-3

# Every Python worker deserialises its own copy of a broadcast, so factors are sent in chunks of 1/N of the limit.
_CHUNKS_PER_LIMIT = 4
_FACTOR_SCHEMA = "class_no int, strip int, log_volume double, directions binary"


@dataclass(frozen=True)
class LinearDiscriminantModel(Model):
    """Classifies by distance to the label means in whitened space, where the shared covariance is the identity."""

    priors: np.ndarray
    centre: np.ndarray
    whitening: np.ndarray
    whitened_means: np.ndarray

    def probabilities(self, features: Matrix) -> np.ndarray:
        dot_products = (
            features @ self.whitening - self.centre @ self.whitening
        ) @ self.whitened_means.T
        return softmax(
            dot_products
            + np.log(self.priors)
            - np.square(self.whitened_means).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QuadraticDiscriminantModel(Model):
    """Models each label as a multivariate normal distribution.

    Attributes:
        supports: Per-label mask of the features that are not always 0. Other features have variance ``loading``.
        is_low_rank: Whether a label has fewer rows than features in its support. If so, its directions give a
            Woodbury correction, subtracted from the distance under ``loading`` alone. Otherwise they whiten.
        factors: Each label's ``directions``, split by row into strips of a few megabytes, with each strip's
            contribution to the log-determinant.
    """

    priors: np.ndarray
    means: np.ndarray
    supports: np.ndarray
    is_low_rank: np.ndarray
    loading: float
    factors: DataFrame

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add class probabilities, scanning ``df`` once per chunk of factors. Small factors need only one scan."""
        spark, chunks = df.sparkSession, self._portions()
        if len(chunks) == 1:
            scorer_bc = self._broadcast(chunks[0][1])
            return df.withColumn(
                "probability",
                map_matrix(lambda batch: softmax(scorer_bc()(batch)), "features"),
            )

        def score_chunk(first_class: int, predicate: Column) -> DataFrame:
            with self._broadcast(predicate) as scorer_bc:
                scores_df = df.select(
                    "row_id",
                    posexplode(
                        map_matrix(lambda batch: scorer_bc()(batch), "features")
                    ),
                )
                return store(scores_df.withColumn("pos", col("pos") + first_class))

        with scratch_tables(spark, "discriminant-terms") as store:
            by_class = union_all(score_chunk(*chunk) for chunk in chunks).groupBy(
                "row_id", "pos"
            )
            ordered_scores = sort_array(
                collect_list(struct("pos", "score"))
            ).score.alias("scores")
            scores_df = (
                by_class.agg(F.sum("col").alias("score"))
                .groupBy("row_id")
                .agg(ordered_scores)
            )
            probabilities_df = scores_df.select(
                "row_id", map_matrix(softmax, "scores").alias("probability")
            )
            return df.join(materialise(probabilities_df, "probabilities"), "row_id")

    def _portions(self) -> list[tuple[int, Column]]:
        """Group consecutive strips into broadcast-sized chunks, returning each chunk's first class and predicate."""
        strips = sorted(
            self.factors.select(
                "class_no", "strip", octet_length("directions")
            ).collect()
        )
        chunk_bytes = max(
            get_setting(self.factors.sparkSession, MAX_BROADCAST_BYTES)
            // _CHUNKS_PER_LIMIT,
            1,
        )
        keyed_strips = zip(
            np.cumsum([size for *_, size in strips]) // chunk_bytes, strips
        )
        chunks = (
            [strip[:2] for _, strip in chunk]
            for _, chunk in groupby(keyed_strips, lambda pair: pair[0])
        )
        key_expr = "(class_no, strip)"
        return [
            (
                chunk[0][0],
                expr(f"{key_expr} >= {chunk[0]} AND {key_expr} <= {chunk[-1]}"),
            )
            for chunk in chunks
        ]

    def _broadcast(self, predicate: Column) -> SharedBroadcast:
        strips = sorted(
            zip(*self.factors.where(predicate).toArrow().to_pydict().values())
        )
        class_range = slice(strips[0][0], strips[-1][0] + 1)
        arrays = (
            array[class_range]
            for array in (self.priors, self.means, self.supports, self.is_low_rank)
        )
        scorer = partial(_log_scores, strips, *arrays, float(self.loading))
        return broadcast_checked(
            self.factors.sparkSession, scorer, "A portion of the covariance factors"
        )


def fit_linear_discriminant(train: TrainRows) -> Model:
    """Fit per-label means and a shared covariance. Only the directions that separate the means are collected."""
    moments = train.moments
    support = moments.variances.any(axis=0)
    moments_bc = broadcast_checked(
        train.rows.sparkSession, moments, "The labels' moments"
    )

    def build_model(_: int, root: np.ndarray) -> Iterator[tuple[bytes]]:
        stats = moments_bc()
        is_low_rank = len(root) < root.shape[1]
        root = root / np.sqrt(max(stats.counts.sum() - len(stats.labels), 1))
        variances, axes = _principal_axes(
            root @ root.T if is_low_rank else root.T @ root
        )
        whitening = np.zeros((len(support), len(variances)))
        whitening[support] = (
            root.T @ (axes / variances) if is_low_rank else axes / np.sqrt(variances)
        )
        yield (
            pickle.dumps(
                vars(
                    _build_whitened_model(
                        stats.labels, stats.counts, stats.means, whitening
                    )
                )
            ),
        )

    [row] = map_scatter_roots(
        train,
        np.zeros(len(train.labels), int),
        support[None],
        build_model,
        "model binary",
    ).collect()
    return LinearDiscriminantModel(**pickle.loads(row.model))


def build_linear_discriminant(
    labels: np.ndarray, counts: np.ndarray, means: np.ndarray, scatter: np.ndarray
) -> LinearDiscriminantModel:
    """Build a model from the label means and within-class ``scatter`` matrix, using a pseudo-inverse."""
    variances, axes = _principal_axes(scatter / max(counts.sum() - len(labels), 1))
    return _build_whitened_model(labels, counts, means, axes / np.sqrt(variances))


def fit_quadratic_discriminant(
    train: TrainRows, loading: float = DIAGONAL_LOADING
) -> Model:
    """Fit a mean and a covariance per label, and materialise the covariance factors as a table."""
    moments = train.moments
    counts = train.moments.counts
    supports = (moments.variances > 0) | (moments.means != 0)
    is_low_rank = counts < supports.sum(axis=1)

    def factorise_covariance(class_no: int, root: np.ndarray) -> Iterator[tuple]:
        root = root / np.sqrt(max(counts[class_no] - 1, 1))
        variances, axes = np.linalg.eigh(
            root @ root.T if is_low_rank[class_no] else root.T @ root
        )
        regularised = np.maximum(variances, 0) + loading
        directions = (axes / np.sqrt(regularised)).T
        if is_low_rank[class_no]:
            directions = directions @ root / np.sqrt(loading)
        for strip_no, strip in enumerate(strips_of(directions)):
            yield class_no, strip_no, np.log(
                regularised[strip] / loading
            ).sum(), directions[strip].tobytes()

    factors_df = map_scatter_roots(
        train, np.arange(len(counts)), supports, factorise_covariance, _FACTOR_SCHEMA
    )
    model_args = (
        train.labels,
        moments.priors,
        moments.means,
        supports,
        is_low_rank,
        loading,
    )
    return QuadraticDiscriminantModel(
        *model_args, materialise(factors_df, "covariance-factors")
    )


def _principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(covariance)
    above_cutoff = variances > EIGENVALUE_CUTOFF * variances.max(initial=0)
    return variances[above_cutoff], axes[:, above_cutoff]


def _build_whitened_model(
    labels: np.ndarray, counts: np.ndarray, means: np.ndarray, whitening: np.ndarray
) -> LinearDiscriminantModel:
    """Build the model in the span of the whitened means. Other directions add the same distance for every label."""
    priors = counts / counts.sum()
    centre = priors @ means
    if whitening.shape[1] > len(labels):
        whitening = whitening @ np.linalg.qr(((means - centre) @ whitening).T).Q
    return LinearDiscriminantModel(
        labels, priors, centre, whitening, (means - centre) @ whitening
    )


def _log_scores(
    strips: list[tuple],
    priors: np.ndarray,
    means: np.ndarray,
    supports: np.ndarray,
    is_low_rank: np.ndarray,
    loading: float,
    features: Matrix,
) -> np.ndarray:
    """Compute the contribution of the sorted ``strips`` to the log posteriors of their classes.

    The prior and diagonal loading terms are added once per class, with its first strip.
    """
    off_support_sq = map_values(np.square, features) @ (~supports).T.astype(float)
    penalties = np.zeros(off_support_sq.shape)
    for idx, (_, class_strips) in enumerate(groupby(strips, lambda strip: strip[0])):
        support = np.flatnonzero(supports[idx])
        centred = to_dense(features, support) - means[idx, support]
        for _, strip_no, log_det, packed in class_strips:
            if strip_no == 0:
                sq_distance = off_support_sq[:, idx] + is_low_rank[idx] * np.vecdot(
                    centred, centred
                )
                penalties[:, idx] += sq_distance / loading - 2 * np.log(priors[idx])
            if packed:
                projected = centred @ np.frombuffer(packed).reshape(-1, len(support)).T
                penalties[:, idx] += log_det + (
                    -1 if is_low_rank[idx] else 1
                ) * np.vecdot(projected, projected)
    return -penalties / 2
