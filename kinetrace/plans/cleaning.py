"""Clean feature tables for training."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinetrace.operators.cleaning import Cleaning, encode_text, sort_columns
from kinetrace.operators.frames import finite_values, local_table, union_all
from kinetrace.operators.labels import attach_labels, subject_labels, unlabelled_rows
from kinetrace.operators.profiling import constant_columns, incomplete_columns
from kinetrace.operators.splits import temporal_split
from kinetrace.session import map_concurrently, run_concurrently
from kinetrace.sources.feature_files import (
    METADATA_COLUMNS,
    read_feature_table,
    write_csv_table,
)
from kinetrace.sources.storage import (
    fixed_paths,
    materialise,
    new_output,
    resolve_output_dir,
    write_table,
)
from kinetrace.sources.tables import (
    get_feature_columns,
    read_stats,
    read_table,
    get_table_path,
)
from kinetrace.study import FAST, GAMES, MOVEMENT, SLOW, TRAFFIC, Modality

ROW_KEYS = ["row_id", "game", "label", "minute_no"]


@dataclass(frozen=True)
class FittedStats:
    """A stats table with its participant labels, split expression and per-game cleaning parameters."""

    stats: DataFrame
    labels: DataFrame
    split: Column
    cleaning: Cleaning

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, modality: Modality
    ) -> "FittedStats":
        """Read the stats table and fit the cleaning on all slow and fast rows, including unlabelled ones."""
        stats_df = read_stats(spark, data_dir, modality).where(col("game").isin(*GAMES))

        def build_labels_and_split() -> tuple[DataFrame, Column]:
            labels_df = subject_labels(read_table(spark, data_dir, "participants"))
            return labels_df, temporal_split(labelled_rows(stats_df, labels_df))

        (labels_df, split_expr), cleaning = run_concurrently(
            spark,
            build_labels_and_split,
            lambda: Cleaning.fit(stats_df, col("game"), get_feature_columns(stats_df)),
        )
        return cls(stats_df, labels_df, split_expr, cleaning)

    @property
    def features(self) -> list[str]:
        """The features retained for the slow game. The fast game is aligned to these."""
        return self.cleaning.kept(SLOW)


def labelled_rows(stats_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the rows of enrolled subjects, with ``label`` and ``minute_no`` columns."""
    labelled_df = attach_labels(stats_df, labels_df).where(col("label").isNotNull())
    return labelled_df.withColumnRenamed("time_interval", "minute_no")


def clean_movement_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``clean_stats`` on the movement stats table."""
    return clean_stats(spark, data_dir, MOVEMENT, output)


def clean_traffic_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``clean_stats`` on the traffic stats table."""
    return clean_stats(spark, data_dir, TRAFFIC, output)


def clean_stats(
    spark: SparkSession, data_dir: str, modality: Modality, output: str | None = None
) -> DataFrame:
    """Drop constant columns, scale and encode per game, align the fast game to the slow one, and add labels.

    Writes the wide table ``cleaned`` partitioned by game, a ``quarantine`` table of rows with no
    enrolled subject, and the reports ``constant_columns``, ``incomplete_columns`` and ``shapes``.
    Returns the cleaned values in long format.
    """
    with new_output(spark, f"{modality.name}-cleaning", output) as output_dir:
        cleaned_df = write_cleaned_tables(spark, data_dir, modality, output_dir)
    return finite_values(
        cleaned_df,
        ROW_KEYS,
        [name for name in cleaned_df.columns if name not in ROW_KEYS],
    )


def write_cleaned_tables(
    spark: SparkSession, data_dir: str, modality: Modality, output_dir: str
) -> DataFrame:
    """Write the ``clean_stats`` tables to a new ``output_dir`` and return the persisted wide table."""
    fitted = FittedStats.read(spark, data_dir, modality)
    cleaning = fitted.cleaning
    feature_columns = fitted.features
    labelled_df = labelled_rows(fitted.stats, fitted.labels)
    cleaned_df = sort_columns(
        cleaning.apply(labelled_df, col("game"), feature_columns, ROW_KEYS)
    )

    profile_df = cleaning.profile().withColumnRenamed("scope", "game")
    loaded_feature_count = len(get_feature_columns(fitted.stats))
    shapes_df = local_table(
        spark,
        [
            (game, stage, cleaning.row_count(game), feature_count)
            for game in GAMES
            for stage, feature_count in zip(
                ("loaded", "before_alignment", "after_alignment"),
                (loaded_feature_count, len(cleaning.kept(game)), len(feature_columns)),
            )
        ],
        "game string, stage string, row_count bigint, feature_count int",
    )
    write_specs = [
        (cleaned_df, f"{output_dir}/cleaned", ["game"]),
        (
            unlabelled_rows(attach_labels(fitted.stats, fitted.labels)),
            f"{output_dir}/quarantine",
        ),
        (
            constant_columns(profile_df, ["game"]).coalesce(1),
            f"{output_dir}/constant_columns",
        ),
        (incomplete_columns(profile_df, ["game"]), f"{output_dir}/incomplete_columns"),
        (shapes_df.coalesce(1), f"{output_dir}/shapes"),
    ]
    written_df, *_ = map_concurrently(
        spark, lambda spec: write_table(*spec), write_specs
    )
    return written_df


def preprocess(
    spark: SparkSession, dataset_paths: Mapping[str, str], output: str | None = None
) -> dict[str, DataFrame]:
    """Fit and apply cleaning to each named feature table separately, without a participants table.

    Features are selected by data type, and the ID column is encoded as ``id_code``. ``NAME_fast``
    is aligned to the features of ``NAME_slow`` if that is non-empty. Writes ``NAME_cleaned.csv`` per
    dataset directly to ``output``, with sorted columns and no row index, and returns the cleaned tables.

    Args:
        dataset_paths: CSV or Parquet path for each dataset name. If the name has a game suffix and
            the table has a ``game`` column, the table is filtered to that game.
    """

    def fit_dataset(name: str) -> tuple[DataFrame, Cleaning]:
        df = _read_dataset(spark, name, dataset_paths[name])
        feature_columns = [
            column for column in df.columns if column not in METADATA_COLUMNS
        ]
        return df, Cleaning.fit(df, lit(name), feature_columns)

    fitted = dict(
        zip(dataset_paths, map_concurrently(spark, fit_dataset, dataset_paths))
    )

    def clean(name: str, output_dir: str) -> DataFrame:
        df, cleaning = fitted[name]
        reference_name = (
            name.removesuffix(FAST) + SLOW if name.endswith(f"_{FAST}") else name
        )
        if reference_name not in fitted or not fitted[reference_name][1].row_count(
            reference_name
        ):
            reference_name = name
        id_column = next(
            (column for column in ("id_path", "subject") if column in df.columns), None
        )
        if id_column:
            df = encode_text(df, id_column, "id_code")
        keys = [key for key in ("row_id", "id_code", "minute_no") if key in df.columns]
        cleaned_df = sort_columns(
            cleaning.apply(
                df, lit(name), fitted[reference_name][1].kept(reference_name), keys
            )
        )
        materialised_df = materialise(cleaned_df, "cleaned-dataset")
        write_csv_table(
            materialised_df.drop("row_id"), f"{output_dir}/{name}_cleaned.csv"
        )
        return materialised_df

    with fixed_paths(
        spark, resolve_output_dir(spark, "preprocessing", output)
    ) as staging_dir:
        return dict(
            zip(
                dataset_paths,
                map_concurrently(
                    spark, lambda name: clean(name, staging_dir), dataset_paths
                ),
            )
        )


def preprocess_stat_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``preprocess`` on both games of both stats tables and return the values in long format."""
    dataset_paths = {
        f"{prefix}_{game}": get_table_path(data_dir, modality.stats_table)
        for prefix, modality in (("mov", MOVEMENT), ("traffic", TRAFFIC))
        for game in GAMES
    }
    keys = ["dataset", "row_id", "id_code", "minute_no"]
    return union_all(
        finite_values(
            df.withColumn("dataset", lit(name)),
            keys,
            [column for column in df.columns if column not in keys],
        )
        for name, df in preprocess(spark, dataset_paths, output).items()
    )


def _read_dataset(spark: SparkSession, name: str, path: str) -> DataFrame:
    df = read_feature_table(spark, path).withColumnRenamed("time_interval", "minute_no")
    game = name.rpartition("_")[2]
    return (
        df.where(col("game") == game) if game in GAMES and "game" in df.columns else df
    )
