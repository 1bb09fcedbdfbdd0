"""Schemas and readers for the study's Parquet tables, each stored as ``NAME.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.sources.feature_files import read_feature_table
from kinetrace.study import MODALITIES, Modality

# Stats table columns that identify a row's source; all other columns are features.
STATS_KEYS = ("row_id", "game", "id_path", "time_interval")


def _build_sample_schema(modality: Modality) -> str:
    measurement_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in modality.columns.items()
    )
    return f"recording_id bigint, seq bigint, {measurement_ddl}, logged_at timestamp"


SCHEMAS = {
    "participants": "subject string, enrolled_at timestamp",
    "corpus_files": "file_id bigint, file_path string, modified_at timestamp",
    "uploads": "upload_id bigint, file_path string, uploaded_at timestamp, csv_text string",
    **{
        modality.sample_table: _build_sample_schema(modality) for modality in MODALITIES
    },
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its fixed schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_samples(spark: SparkSession, data_dir: str, modality: Modality) -> DataFrame:
    """Read the samples from all recordings of ``modality``."""
    return read_table(spark, data_dir, modality.sample_table)


def read_all_columns(
    spark: SparkSession, data_dir: str, modality: Modality
) -> DataFrame:
    """Read the samples of ``modality`` with schema merging, including columns outside the fixed schema."""
    return spark.read.parquet(
        get_table_path(data_dir, modality.sample_table), mergeSchema=True
    )


def read_stats(spark: SparkSession, data_dir: str, modality: Modality) -> DataFrame:
    """Read the bucket summaries of ``modality`` with all stored feature columns."""
    return read_feature_table(spark, get_table_path(data_dir, modality.stats_table))


def get_feature_columns(stats_df: DataFrame) -> list[str]:
    """Return the feature column names of a stats table."""
    return [name for name in stats_df.columns if name not in STATS_KEYS]
