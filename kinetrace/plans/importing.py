"""Import feature files into the study tables used for cleaning and training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id

from kinetrace.functions.paths import SUBJECT_SEGMENT_POSITION, extract_subject
from kinetrace.operators.frames import union_all
from kinetrace.session import map_concurrently
from kinetrace.sources.feature_files import (
    METADATA_COLUMNS,
    get_feature_path,
    read_feature_table,
)
from kinetrace.sources.storage import list_dir, write_table
from kinetrace.sources.tables import STATS_KEYS, get_table_path
from kinetrace.study import GAMES, MODALITIES, Modality


def import_feature_tables(spark: SparkSession, input_dir: str, data_dir: str) -> None:
    """Import the four ``MODALITY_GAME_stat.csv`` files in ``input_dir`` as new stats tables in ``data_dir``.

    The files may come from ``build_feature_tables`` or from a legacy tool. If ``data_dir`` has no
    participants table, one is created from the distinct subjects in the files.
    """

    def import_modality(modality: Modality) -> DataFrame:
        df = union_all(
            _read_game(spark, get_feature_path(input_dir, modality.name, game), game)
            for game in GAMES
        )
        indexed_df = df.withColumn("row_id", monotonically_increasing_id())
        stats_df = indexed_df.selectExpr(
            *STATS_KEYS, f"* EXCEPT ({', '.join(STATS_KEYS)})"
        )
        return write_table(
            stats_df, get_table_path(data_dir, modality.stats_table)
        ).select("id_path")

    id_paths_df = union_all(map_concurrently(spark, import_modality, MODALITIES))
    if not list_dir(spark, get_table_path(data_dir, "participants")):
        subjects_df = (
            id_paths_df.select(extract_subject(col("id_path")).alias("subject"))
            .dropna()
            .distinct()
        )
        write_table(subjects_df, get_table_path(data_dir, "participants"))


def _read_game(spark: SparkSession, path: str, game: str) -> DataFrame:
    df = read_feature_table(spark, path).withColumnRenamed("minute_no", "time_interval")
    subject = extract_subject(col("id_path" if "id_path" in df.columns else "subject"))
    key_exprs = {
        "game": lit(game),
        "id_path": concat(lit("./" * SUBJECT_SEGMENT_POSITION), subject),
    }
    return df.withColumns(key_exprs).drop(
        *(name for name in METADATA_COLUMNS if name not in STATS_KEYS)
    )
