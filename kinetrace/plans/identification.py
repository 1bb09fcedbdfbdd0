"""Identify the participants in new raw recordings with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kinetrace.functions import sql_text
from kinetrace.functions.paths import extract_subject
from kinetrace.models.identifier import Identifier
from kinetrace.models.lineup import Classifier, classifier_fingerprint, fit_classifier
from kinetrace.operators.metrics import count_votes, majority_vote
from kinetrace.operators.signals import bucketed_signals
from kinetrace.operators.splits import TRAIN
from kinetrace.operators.summaries import count_column, statistic_columns, summarise
from kinetrace.plans.catalog import accepted_recordings
from kinetrace.plans.cleaning import FittedStats
from kinetrace.plans.ingest import ingest_movement_csv, summarise_extra_columns
from kinetrace.plans.training_sets import write_training_set
from kinetrace.session import run_concurrently
from kinetrace.sources.stamps import tables_stamp
from kinetrace.sources.storage import (
    new_output,
    resolve_output_dir,
    publish_if_changed,
    write_table,
)
from kinetrace.sources.tables import read_all_columns
from kinetrace.study import MOVEMENT, SLOW, Modality


def identify_new_recordings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the participant for each raw movement recording, using a model trained on the stats table.

    Writes the ``identifier`` model and the per-bucket ``predictions`` made by the saved model.
    """
    output_dir = resolve_output_dir(spark, "new-recordings", output)
    identifier = load_or_train_identifier(
        spark, data_dir, "linear_discriminant", output_dir
    )
    summaries_df = movement_summaries(
        identifier, read_all_columns(spark, data_dir, MOVEMENT), "recording_id"
    )
    scored_df = identifier.score(summaries_df, SLOW, ["recording_id", "bucket_no"])
    accepted_df = scored_df.join(
        accepted_recordings(spark, data_dir, MOVEMENT), "recording_id"
    )
    return _predict_subjects(identifier, accepted_df, "recording_id", output_dir)


def identify_uploaded_recordings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the participant for each uploaded movement file, to detect misfiled and anonymous uploads.

    Writes the same tables as ``identify_new_recordings``.
    """
    output_dir = resolve_output_dir(spark, "uploaded-recordings", output)
    identifier, samples_df = run_concurrently(
        spark,
        lambda: load_or_train_identifier(
            spark, data_dir, "linear_discriminant", output_dir
        ),
        lambda: ingest_movement_csv(spark, data_dir),
    )
    summaries_df = movement_summaries(identifier, samples_df, "file_path")
    if missing_features := sorted(
        set(identifier.feature_names) - set(summaries_df.columns)
    ):
        summaries_df = _with_extra_features(
            summaries_df, summarise_extra_columns(spark, data_dir), missing_features
        )
    scored_df = identifier.score(summaries_df, SLOW, ["file_path", "bucket_no"])
    enriched_df = scored_df.withColumn("subject", extract_subject(col("file_path")))
    return _predict_subjects(identifier, enriched_df, "file_path", output_dir)


def load_or_train_identifier(
    spark: SparkSession, data_dir: str, classifier: Classifier | str, output_dir: str
) -> Identifier:
    """Load ``identifier`` from ``output_dir``, training it first if it is missing or its tables or classifier changed."""
    cache_key = tables_stamp(
        spark, data_dir, [MOVEMENT.stats_table, "participants"]
    ), classifier_fingerprint(classifier)
    model_path = publish_if_changed(
        spark,
        f"{output_dir}/identifier",
        lambda path: train_identifier(spark, data_dir, classifier).save(path),
        cache_key,
    )
    return Identifier.load(spark, model_path)


def train_identifier(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier | str,
    modality: Modality = MOVEMENT,
) -> Identifier:
    """Fit the cleaning parameters and a classifier on the stats table of ``modality``."""
    fitted = FittedStats.read(spark, data_dir, modality)
    model = fit_classifier(classifier, write_training_set(fitted).split(TRAIN))
    return Identifier(model, fitted.features, fitted.cleaning, fitted.labels)


def movement_summaries(
    identifier: Identifier, samples_df: DataFrame, key: str
) -> DataFrame:
    """Build wide summaries per recording ``key`` for only the columns the model uses, including non-standard ones."""
    feature_names = identifier.feature_names
    modality = MOVEMENT.with_columns(samples_df.dtypes)
    channels = [
        channel
        for channel in modality.channels
        if set(feature_names) & set(statistic_columns([channel]))
    ]
    vocabulary = {
        column: [
            name.removeprefix(prefix)
            for name in feature_names
            if name.startswith(prefix)
        ]
        for column in modality.categories
        for prefix in [count_column(column, "")]
    }
    measurements_df = samples_df.select(
        key, "seq", *map(sql_text.quoted, modality.columns)
    )
    summary = summarise(
        bucketed_signals(measurements_df, modality, [key]),
        channels,
        modality.categories,
    )
    return summary.wide(vocabulary, absent=None)


def _with_extra_features(
    summaries_df: DataFrame, extras_df: DataFrame, feature_names: list[str]
) -> DataFrame:
    """Left-join ``feature_names`` from the long-format table of columns that only some files have."""
    join_keys = ["file_path", "bucket_no"]
    feature_map_df = (
        extras_df.where(col("feature").isin(feature_names))
        .groupBy(*join_keys)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(feature, struct(num_value, text_value)))) AS _extras"
            )
        )
    )
    fields = {
        name: "text_value" if name.endswith("_mode") else "num_value"
        for name in feature_names
    }
    exprs = (
        f"_extras[{sql_text.text(name)}].{field} AS {sql_text.quoted(name)}"
        for name, field in fields.items()
    )
    return summaries_df.join(feature_map_df, join_keys, "left").selectExpr(
        "* EXCEPT (_extras)", *exprs
    )


def _predict_subjects(
    identifier: Identifier, scored_df: DataFrame, key: str, output: str
) -> DataFrame:
    with new_output(scored_df.sparkSession, "predictions", output) as output_dir:
        predictions_df = write_table(scored_df, f"{output_dir}/predictions")
    group_keys = [key, "subject"]
    subjects_df = identifier.labels.selectExpr(
        "label AS prediction", "subject AS predicted_subject"
    )
    majority_df = majority_vote(
        count_votes(predictions_df, group_keys), group_keys
    ).join(subjects_df, "prediction")
    return majority_df.select(*group_keys, "buckets", "predicted_subject", "votes")
