"""Identify participants by posture, independent of standing position and game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, forall, monotonically_increasing_id

from kinetrace.functions import sql_text
from kinetrace.models.base import TrainRows
from kinetrace.models.lineup import fit_classifier
from kinetrace.operators.labels import subject_labels
from kinetrace.operators.posture import posture_fingerprints
from kinetrace.operators.splits import TRAIN, split_at_minute
from kinetrace.plans.catalog import accepted_recordings
from kinetrace.sources.storage import new_output, write_table
from kinetrace.sources.tables import read_samples, read_table
from kinetrace.study import MOVEMENT


def movement_fingerprints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fingerprint every minute of every movement recording, and match it to a participant.

    Participants are enrolled from the training minutes of their slow game. Matching uses linear
    discriminant analysis, which weights each feature by how well it separates participants. Writes
    ``fingerprints``; ``is_match`` is null for recordings with no enrolled subject.
    """
    labels_df = subject_labels(read_table(spark, data_dir, "participants"))
    recordings_df = accepted_recordings(spark, data_dir, MOVEMENT).join(
        labels_df, "subject", "left"
    )
    per_minute_df = posture_fingerprints(read_samples(spark, data_dir, MOVEMENT)).join(
        recordings_df, "recording_id"
    )
    indexed_df = per_minute_df.withColumns(
        {"split": split_at_minute(), "row_id": monotonically_increasing_id()}
    )
    with new_output(spark, "fingerprints", output) as output_dir:
        fingerprints_df = write_table(indexed_df, f"{output_dir}/fingerprints")

    is_complete = forall("fingerprint", lambda value: value.isNotNull())
    train_df = fingerprints_df.where(
        (col("split") == TRAIN) & col("label").isNotNull() & is_complete
    )
    train_rows = TrainRows.of(train_df.withColumnRenamed("fingerprint", "features"))
    # Impute missing features with the training mean to avoid favouring any participant.
    feature_means = (
        train_rows.moments.priors @ train_rows.moments.means
        if train_rows.row_count
        else []
    )
    means_sql = sql_text.sql_array(map(sql_text.number, feature_means), "double")
    imputed_df = fingerprints_df.selectExpr(
        "*", f"zip_with(fingerprint, {means_sql}, (a, b) -> coalesce(a, b)) AS features"
    )

    scored_df = fit_classifier("linear_discriminant", train_rows).score(imputed_df)
    subjects_df = labels_df.selectExpr(
        "label AS prediction", "subject AS matched_subject"
    )
    return scored_df.join(subjects_df, "prediction").selectExpr(
        "recording_id",
        "minute_no",
        "game",
        "subject",
        "split",
        "samples",
        "fingerprint",
        "matched_subject",
        "p_prediction AS confidence",
        "prediction = label AS is_match",
    )
