"""Feature vectors split by time: train on early slow-game minutes, test on later ones, transfer to the fast game."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, forall, when, xxhash64

from kinetrace.functions import sql_text
from kinetrace.operators.count_maps import insert_counts, mapped_features
from kinetrace.operators.frames import local_table
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import get_current_version_path, write_table
from kinetrace.study import FAST, SLOW

TRAIN, TEST, UNUSED = "train", "test", "unused"
SPLITS = (TRAIN, TEST, UNUSED, FAST)
SCORED_SPLITS = (TRAIN, TEST, FAST)
HELD_OUT = (TEST, FAST)

TRAIN_MINUTES, TEST_MINUTES = 8, 2

_NAMES_SCHEMA = "position int, feature string"
_MIN_PARTITION_ROWS = 400
_FULL_PARTITION_ROWS = 200_000
_FULL_PARTITION_CELLS = 1 << 22


@dataclass(frozen=True)
class TrainingSet:
    """Rows with a unique ``row_id``, ``label``, ``split`` and an array of ``features``."""

    rows: DataFrame
    feature_names: list[str]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainingSet":
        """Load a training set written by ``save`` from ``path``, or from its current version."""
        path = get_current_version_path(spark, path, holding="vectors") or path
        return cls(
            spark.read.parquet(f"{path}/vectors"), read_feature_names(spark, path)
        )

    def split(self, *names: str) -> DataFrame:
        """Return the rows of the given splits."""
        return self.rows.where(col("split").isin(*names))

    def where(self, condition: Column) -> "TrainingSet":
        """Filter every split by ``condition``."""
        return TrainingSet(self.rows.where(condition), self.feature_names)

    def split_sizes(self) -> dict[str, int]:
        """Return the row count of each split."""
        return dict.fromkeys(SPLITS, 0) | dict(
            self.rows.groupBy("split").count().collect()
        )

    def only(self, names: Sequence[str]) -> "TrainingSet":
        """Select only the features in ``names``."""
        feature_exprs = [
            f"features[{self.feature_names.index(name)}]" for name in names
        ]
        features = F.expr(sql_text.sql_array(feature_exprs, "double"))
        return TrainingSet(self.rows.withColumn("features", features), list(names))

    def without(self, substring: str) -> "TrainingSet":
        """Drop every feature whose name contains ``substring``."""
        return self.only([name for name in self.feature_names if substring not in name])

    def save(self, path: str) -> "TrainingSet":
        """Write ``vectors``, partitioned by split, and ``feature_names``; return the saved set."""
        spark = self.rows.sparkSession
        saved_df, _ = run_concurrently(
            spark,
            lambda: write_table(self.rows, f"{path}/vectors", ["split"]),
            lambda: write_feature_names(spark, self.feature_names, path),
        )
        return TrainingSet(saved_df, self.feature_names)


def write_feature_names(spark: SparkSession, names: Sequence[str], path: str) -> None:
    """Write the ``feature_names`` table, which maps each vector position to its feature."""
    names_df = local_table(spark, enumerate(names), _NAMES_SCHEMA)
    write_table(names_df.coalesce(1), f"{path}/feature_names")


def read_feature_names(spark: SparkSession, path: str) -> list[str]:
    """Read the names written by ``write_feature_names``, in vector order."""
    names_df = spark.read.schema(_NAMES_SCHEMA).parquet(f"{path}/feature_names")
    return [name for _, name in sorted(names_df.collect())]


def assemble_features(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    on_null: Literal["zero", "drop", "fail"] = "zero",
) -> DataFrame:
    """Select ``keys`` and assemble the feature columns into one ``features`` array.

    ``on_null`` controls whether a null becomes 0, drops its row or fails the job. If any features are counts
    in a map column, the result is a sparse MLlib vector instead of an array, and missing counts are 0.
    """
    if mapped := mapped_features(df, features):
        maps = ", ".join(
            sorted({sql_text.quoted(column) for column, _ in mapped.values()})
        )
        scalars = [name for name in features if name not in mapped]
        return insert_counts(
            assemble_features(
                df, scalars, [*keys, f"struct({maps}) AS _maps"], on_null
            ),
            features,
            mapped,
        )
    feature_exprs = [sql_text.quoted(name) for name in features]
    if on_null == "zero":
        feature_exprs = [f"coalesce({expr}, 0D)" for expr in feature_exprs]
    vectors_df = df.selectExpr(
        *keys, f"{sql_text.sql_array(feature_exprs, 'double')} AS features"
    )
    if on_null == "zero":
        return vectors_df
    is_complete = forall("features", lambda value: value.isNotNull())
    if on_null == "drop":
        return vectors_df.where(is_complete)
    return vectors_df.where(
        assert_true(is_complete, "A feature value is missing").isNull()
    )


def temporal_split(
    df: DataFrame,
    train_minutes: int = TRAIN_MINUTES,
    test_minutes: int | None = TEST_MINUTES,
) -> Column:
    """Assign each row a split, based on the earliest distinct ``minute_no`` values of the slow game.

    If ``test_minutes`` is None, every slow-game minute after the training period goes to the test split.
    """
    slow_minutes_df = df.where(col("game") == SLOW).select("minute_no").distinct()
    earliest_rows = slow_minutes_df.orderBy("minute_no").take(
        train_minutes + (test_minutes or 0)
    )
    minutes = [row.minute_no for row in earliest_rows]
    return (
        when(col("game") == FAST, FAST)
        .when(col("minute_no").isin(minutes[:train_minutes]), TRAIN)
        .when(col("minute_no").isin(minutes[train_minutes:]), TEST)
        .otherwise(TEST if test_minutes is None else UNUSED)
    )


def with_splits(
    df: DataFrame, keys: Sequence[str] = ("recording_id", "bucket_no")
) -> DataFrame:
    """Add ``split`` and a partitioning-independent ``row_id`` to labelled buckets, and repartition across all cores.

    Every slow-game minute after the training period goes to the test split.
    """
    split, row_count = run_concurrently(
        df.sparkSession, lambda: temporal_split(df, test_minutes=None), df.count
    )
    return repartition_small_table(
        df.withColumns({"split": split, "row_id": xxhash64(*keys)}), row_count, "row_id"
    )


def split_at_minute(last_train_minute: int = TRAIN_MINUTES) -> Column:
    """Assign each row a split using a fixed ``minute_no`` cutoff; later slow-game rows go to the test split."""
    slow_split = when(col("minute_no") <= last_train_minute, TRAIN).otherwise(TEST)
    return when(col("game") == FAST, FAST).otherwise(slow_split)


def repartition_small_table(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition a table with few files across all cores. A large table already has enough input splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if row_count >= cores * min(
        _FULL_PARTITION_ROWS, _FULL_PARTITION_CELLS // len(df.columns)
    ):
        return df
    return df.repartition(max(1, min(cores, row_count // _MIN_PARTITION_ROWS)), *keys)
