"""Registry of the study's classifiers, with helpers to fit and load them."""

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from kinetrace.models import (
    bayes,
    boosting,
    discriminant,
    forest,
    mllib,
    neighbours,
    stumps,
    svm,
)
from kinetrace.models.base import LinearModel, Model, PriorModel, TrainRows, read_model

Classifier = Callable[[TrainRows], Model]

# Listed in leaderboard order; the earlier entry wins a tie.
CLASSIFIERS: dict[str, Classifier] = {
    "kernel_svm": svm.fit_kernel_svm,
    "extra_trees": forest.fit_extra_trees,
    "linear_discriminant": discriminant.fit_linear_discriminant,
    "decision_tree": forest.fit_decision_tree,
    "nearest_neighbours": neighbours.fit_nearest_neighbours,
    "random_forest": forest.fit_random_forest,
    "neural_network": mllib.fit_neural_network,
    "boosted_stumps": stumps.fit_boosted_stumps,
    "gaussian_bayes": bayes.fit_gaussian_bayes,
    "quadratic_discriminant": discriminant.fit_quadratic_discriminant,
    "logistic_regression": mllib.fit_logistic_regression,
    "gradient_boosting": boosting.fit_gradient_boosting,
    "bernoulli_bayes": bayes.fit_bernoulli_bayes,
}

_MODEL_TYPES = (
    PriorModel,
    LinearModel,
    bayes.BernoulliBayesModel,
    bayes.GaussianBayesModel,
    boosting.GradientBoostingModel,
    discriminant.LinearDiscriminantModel,
    discriminant.QuadraticDiscriminantModel,
    forest.ForestModel,
    mllib.NetworkModel,
    neighbours.NeighboursModel,
    stumps.BoostedStumpsModel,
    svm.KernelSvmModel,
)


def fit_classifier(classifier: Classifier | str, rows: DataFrame | TrainRows) -> Model:
    """Fit a classifier, falling back to class priors if there are no features or fewer than two labels."""
    train = rows if isinstance(rows, TrainRows) else TrainRows.of(rows)
    if len(train.labels) < 2 or train.feature_count == 0:
        return PriorModel(train.labels, train.moments.priors)
    return (CLASSIFIERS[classifier] if isinstance(classifier, str) else classifier)(
        train
    )


def classifier_fingerprint(classifier: Classifier | str) -> str | bytes:
    """Return a value that changes whenever the classifier does: its name, or its pickled code and arguments."""
    return classifier if isinstance(classifier, str) else cloudpickle.dumps(classifier)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model saved at ``path``."""
    return read_model(
        spark, path, {model_type.__name__: model_type for model_type in _MODEL_TYPES}
    )
