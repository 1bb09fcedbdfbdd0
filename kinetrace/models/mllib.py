"""Logistic regression and a small neural network, trained with MLlib unless the dataset is large.

MLlib has less overhead per pass, but NumPy blocks have higher throughput on large datasets. Only the fitted
weights are kept, so these models are scored and saved like all others.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.sql import DataFrame

from kinetrace.models.base import SEED, LinearModel, Model, TrainRows, softmax
from kinetrace.models.logistic import minimise_log_loss
from kinetrace.models.moments import feature_vector
from kinetrace.models.network import unpack_layers, minimise_cross_entropy
from kinetrace.operators.matrices import Matrix

_MAX_MLLIB_CELLS = 1 << 20
_MAX_LINEAR_ITERATIONS = 2000


@dataclass(frozen=True)
class NetworkModel(LinearModel):
    """A neural network with one sigmoid hidden layer and a softmax output layer."""

    hidden_weights: np.ndarray
    hidden_intercepts: np.ndarray

    def probabilities(self, features: Matrix) -> np.ndarray:
        hidden = (
            1 + np.tanh((features @ self.hidden_weights + self.hidden_intercepts) / 2)
        ) / 2
        return softmax(hidden @ self.weights + self.intercepts)


def fit_logistic_regression(train: TrainRows, penalty: float = 1.0) -> Model:
    """Minimise the total log loss plus ``penalty`` times half the squared L2 norm of the weights, to convergence."""
    if _is_large(train):
        return minimise_log_loss(train, penalty, _MAX_LINEAR_ITERATIONS)
    model = LogisticRegression(
        labelCol="class_no",
        family="multinomial",
        regParam=penalty / train.row_count,
        standardization=False,
        maxIter=_MAX_LINEAR_ITERATIONS,
        tol=1e-8,
    ).fit(to_mllib_vectors(train))
    return LinearModel(
        train.labels,
        model.coefficientMatrix.toArray().T,
        model.interceptVector.toArray(),
    )


def fit_neural_network(
    train: TrainRows, units: int = 100, iterations: int = 200
) -> Model:
    """Fit a network with one hidden layer by minimising cross-entropy with L-BFGS."""
    layers = train.feature_count, units, len(train.labels)
    if _is_large(train):
        weights = minimise_cross_entropy(train, layers, iterations)
    else:
        trainer = MultilayerPerceptronClassifier(
            labelCol="class_no", layers=layers, maxIter=iterations, seed=SEED
        )
        weights = trainer.fit(to_mllib_vectors(train)).weights.toArray()
    hidden_weights, hidden_intercepts, output_weights, output_intercepts = (
        unpack_layers(weights, layers)
    )
    return NetworkModel(
        train.labels,
        output_weights,
        output_intercepts,
        hidden_weights,
        hidden_intercepts,
    )


def to_mllib_vectors(train: TrainRows) -> DataFrame:
    """Convert the training rows to class indices and MLlib feature vectors."""
    return train.for_many_passes(train.rows).select(
        "class_no", feature_vector(train.rows).alias("features")
    )


def _is_large(train: TrainRows) -> bool:
    return train.row_count * train.feature_count > _MAX_MLLIB_CELLS
