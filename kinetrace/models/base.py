"""Training input, scoring and model persistence shared by all classifiers."""

import math
from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinetrace.functions import sql_text
from kinetrace.models.binning import Binned
from kinetrace.models.moments import LabelMoments, label_moments
from kinetrace.models.value_counts import fit_cuts
from kinetrace.operators.matrices import Matrix, map_matrix
from kinetrace.session import broadcast_checked, memoize
from kinetrace.sources.storage import write_table

SEED = 42

# Lower bound on the probability reported for the true label, to keep log loss finite.
MIN_PROBABILITY = 1e-15

_MIN_PARTITION_ROWS = 1500
_PARAMETER_SCHEMA = (
    "kind string, name string, dtype string, shape array<bigint>, data binary"
)


@dataclass(frozen=True)
class TrainRows:
    """Training data with ``row_id``, ``features`` and ``class_no``, the label's index in ``labels``.

    Labels may have gaps; class indices are contiguous. ``features`` is an array or a sparse MLlib vector.
    The first call to ``binned`` materialises the binned table, which later models reuse.
    """

    rows: DataFrame
    moments: LabelMoments
    binned: Callable[[], Binned]

    @classmethod
    def of(
        cls, df: DataFrame, cuts: Callable[[], np.ndarray] | None = None
    ) -> "TrainRows":
        """Build training data from ``row_id``, ``label`` and ``features``. ``cuts`` may supply known bin thresholds."""
        moments = label_moments(df)
        class_no = (
            f"int(array_position({label_array(moments.labels)}, label)) - 1 AS class_no"
        )
        indexed_df = df.selectExpr("row_id", class_no, "features")
        cuts = cuts or (lambda: fit_cuts(indexed_df, moments.means.shape[1]))
        return cls(
            indexed_df,
            moments,
            memoize(lambda: Binned.of(indexed_df, cuts(), moments.counts)),
        )

    def for_many_passes(self, df: DataFrame) -> DataFrame:
        """Coalesce ``df`` to avoid small partitions whose scheduling overhead would exceed their compute time."""
        return df.coalesce(math.ceil(self.row_count / _MIN_PARTITION_ROWS))

    @property
    def labels(self) -> np.ndarray:
        """The label of each class."""
        return self.moments.labels

    @property
    def row_count(self) -> int:
        """Number of rows."""
        return int(self.moments.counts.sum())

    @property
    def feature_count(self) -> int:
        """Number of features."""
        return self.moments.means.shape[-1]


@dataclass(frozen=True)
class Model:
    """A fitted classifier. Its fields are NumPy arrays, or DataFrames if they grow with the data."""

    labels: np.ndarray

    # Relative tolerance within which a probability counts as tied with the maximum.
    tie_tolerance: ClassVar[float] = 0.0

    def probabilities(self, features: Matrix) -> np.ndarray:
        """Return the probability of each label for a batch of feature vectors. Runs on executors."""
        raise NotImplementedError

    def importances(self) -> np.ndarray | None:
        """Return normalised feature importances, or None if the model does not support them."""
        return None

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` array column, in the order of ``labels``."""
        get_model = broadcast_checked(df.sparkSession, self, "The model")
        return df.withColumn(
            "probability",
            map_matrix(
                lambda features: get_model().probabilities(features), "features"
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``prediction``, the most probable label. Ties go to the lowest label.

        Also adds its probability ``p_prediction``, and ``p_label`` if ``df`` has a ``label`` column.
        Returns no rows if the model has no labels.
        """
        labels = label_array(self.labels)
        best_position = "array_position(probability, _top)"
        if self.tie_tolerance:
            is_tied = f"p >= _top * {sql_text.number(1 - self.tie_tolerance)}"
            best_position = (
                f"array_position(transform(probability, p -> {is_tied}), true)"
            )
        output_exprs = [
            f"{labels}[_best] AS prediction",
            "probability[_best] AS p_prediction",
        ]
        if "label" in df.columns:
            label_probability = (
                f"get(probability, int(array_position({labels}, label)) - 1)"
            )
            output_exprs.append(
                f"greatest({label_probability}, {sql_text.number(MIN_PROBABILITY)}) AS p_label"
            )
        return (
            self.with_probabilities(df.where(lit(len(self.labels) > 0)))
            .selectExpr("*", "array_max(probability) AS _top")
            .selectExpr("*", f"int({best_position}) - 1 AS _best")
            .selectExpr(
                *(name for name in df.columns if name != "features"), *output_exprs
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write array fields to the ``parameters`` table and each DataFrame field to its own table in ``model_dir``."""
        records = []
        for field in fields(self):
            value = getattr(self, field.name)
            if isinstance(value, DataFrame):
                write_table(value, f"{model_dir}/{field.name}")
                continue
            array = np.asarray(value)
            records.append(
                (
                    type(self).__name__,
                    field.name,
                    array.dtype.str,
                    array.shape,
                    array.tobytes(),
                )
            )
        table = pa.table(
            list(map(list, zip(*records))),
            names=["kind", "name", "dtype", "shape", "data"],
        )
        write_table(
            spark.createDataFrame(table, _PARAMETER_SCHEMA).coalesce(1),
            f"{model_dir}/parameters",
        )


@dataclass(frozen=True)
class PriorModel(Model):
    """Predicts from class priors only, as a fallback for uninformative training data."""

    priors: np.ndarray

    def probabilities(self, features: Matrix) -> np.ndarray:
        return np.tile(self.priors, (len(features), 1))


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear classifier with softmax output."""

    weights: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, features: Matrix) -> np.ndarray:
        return softmax(features @ self.weights + self.intercepts)


def read_model(
    spark: SparkSession, model_dir: str, model_classes: dict[str, type[Model]]
) -> Model:
    """Load a model written by ``Model.save``, looking up its class by name in ``model_classes``."""
    records = (
        spark.read.schema(_PARAMETER_SCHEMA)
        .parquet(f"{model_dir}/parameters")
        .collect()
    )
    model_class = model_classes[records[0].kind]
    params = {
        row.name: np.frombuffer(row.data, row.dtype).reshape(row.shape)
        for row in records
    }
    for field in fields(model_class):
        if field.name not in params:
            params[field.name] = spark.read.parquet(f"{model_dir}/{field.name}")
    return model_class(**params)


def label_array(labels: np.ndarray) -> str:
    """Format ``labels`` as a SQL array expression."""
    return sql_text.sql_array(labels, "int")


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax of ``scores`` along ``axis``."""
    weights = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return weights / weights.sum(axis=axis, keepdims=True)


def to_proportions(values: np.ndarray) -> np.ndarray:
    """Normalise ``values`` to sum to 1, unless they are all 0."""
    return values / (values.sum() or 1)
