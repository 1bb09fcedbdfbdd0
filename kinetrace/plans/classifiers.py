"""One job per classifier: fit on the training split, then score the train, test and fast splits."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.models.lineup import Classifier, fit_classifier
from kinetrace.operators.splits import SCORED_SPLITS, TRAIN
from kinetrace.plans.training_sets import prepare_training_set
from kinetrace.study import MOVEMENT, TRAFFIC, Modality


def scored_rows(
    spark: SparkSession,
    data_dir: str,
    modality: Modality,
    classifier: Classifier | str,
    *splits: str
) -> DataFrame:
    """Fit ``classifier`` on the training split and score ``splits``, keeping the row metadata."""
    training_set = prepare_training_set(spark, data_dir, modality)
    return fit_classifier(classifier, training_set.split(TRAIN)).score(
        training_set.split(*splits)
    )


def classify(
    spark: SparkSession, data_dir: str, modality: Modality, classifier: Classifier | str
) -> DataFrame:
    """Return each row's prediction and the probabilities of its predicted and true labels."""
    scored_df = scored_rows(spark, data_dir, modality, classifier, *SCORED_SPLITS)
    return scored_df.select(
        "row_id", "split", "label", "prediction", "p_prediction", "p_label"
    )


def classify_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from movement with an RBF-kernel SVM."""
    return classify(spark, data_dir, MOVEMENT, "kernel_svm")


def classify_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from movement with an extra-trees classifier (no bootstrapping)."""
    return classify(spark, data_dir, MOVEMENT, "extra_trees")


def classify_linear_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from movement with linear discriminant analysis (LDA)."""
    return classify(spark, data_dir, MOVEMENT, "linear_discriminant")


def classify_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from movement with an unpruned decision tree."""
    return classify(spark, data_dir, MOVEMENT, "decision_tree")


def classify_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from traffic with k-nearest neighbours (k = 5)."""
    return classify(spark, data_dir, TRAFFIC, "nearest_neighbours")


def classify_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from movement with a random forest."""
    return classify(spark, data_dir, MOVEMENT, "random_forest")


def classify_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from movement with a single-hidden-layer neural network."""
    return classify(spark, data_dir, MOVEMENT, "neural_network")


def classify_boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from traffic with AdaBoost on decision stumps."""
    return classify(spark, data_dir, TRAFFIC, "boosted_stumps")


def classify_gaussian_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from movement with Gaussian naive Bayes."""
    return classify(spark, data_dir, MOVEMENT, "gaussian_bayes")


def classify_quadratic_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from traffic with quadratic discriminant analysis (QDA)."""
    return classify(spark, data_dir, TRAFFIC, "quadratic_discriminant")


def classify_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from movement with regularised multinomial logistic regression."""
    return classify(spark, data_dir, MOVEMENT, "logistic_regression")


def classify_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from traffic with gradient-boosted trees."""
    return classify(spark, data_dir, TRAFFIC, "gradient_boosting")


def classify_bernoulli_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify participants from movement with Bernoulli naive Bayes, binarising each feature at its minimum."""
    return classify(spark, data_dir, MOVEMENT, "bernoulli_bayes")
