"""Assign integer labels to participants and resolve identity paths to those labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kinetrace.functions.paths import extract_subject_segment
from kinetrace.operators.ranking import sorted_codes


def subject_labels(participants: DataFrame) -> DataFrame:
    """Build a lookup table that labels each ``subject`` in code-point order, so ``user10`` precedes ``user2``."""
    return sorted_codes(participants, [], "subject").withColumnRenamed("code", "label")


def attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Extract ``subject`` from ``id_path`` and join its ``label``, which is null for unenrolled subjects."""
    return df.withColumn("subject", extract_subject_segment(col("id_path"))).join(
        labels, "subject", "left"
    )


def with_label_status(labelled_df: DataFrame) -> DataFrame:
    """Add a ``status`` column containing ``labelled`` or the reason the label is missing."""
    status = (
        when(col("id_path").isNull(), "no_path")
        .when(col("subject").isNull(), "short_path")
        .when(col("label").isNull(), "unknown_subject")
        .otherwise("labelled")
    )
    return labelled_df.withColumn("status", status)


def unlabelled_rows(labelled_df: DataFrame) -> DataFrame:
    """Return the rows without a label, with the reason in ``status``."""
    return with_label_status(labelled_df.where(col("label").isNull())).drop("label")
