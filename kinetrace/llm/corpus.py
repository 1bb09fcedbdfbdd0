"""Corpus table readers and column helpers that preserve the caller's columns."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, crc32, inline, lit, struct

from kinetrace.sources.tables import get_table_path

_SMALL_CORPUS_ROWS_PER_CORE = 2000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A small corpus is often a single Parquet row group, so it is repartitioned to use all cores.
    """
    docs = spark.read.parquet(get_table_path(data_dir, "documents"))
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if docs.count() <= parallelism * _SMALL_CORPUS_ROWS_PER_CORE
        else docs
    )


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for the labelled documents: 1 is good and 0 is bad."""
    return spark.read.parquet(get_table_path(data_dir, "labels")).select(
        "doc_id", col("quality").alias("label")
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must not leak into training data: ``item_id`` and ``text``."""
    return spark.read.parquet(get_table_path(data_dir, "benchmark"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def in_fold(fold_index: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``n_folds`` equals ``fold_index``. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold_index
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one binary label per document, ignoring other values and resolving conflicts to 0."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))


def make_temp_column_names(count: int) -> list[str]:
    """Generate temporary column names that will not collide with input columns."""
    return [f"_{uuid.uuid4().hex}" for _ in range(count)]


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct so result columns cannot overwrite them."""
    return docs.select(struct("*").alias("row"), "text")


def expand_struct(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of ``struct_column`` as top-level columns.

    The struct is evaluated once per row: Spark does not duplicate the expression in later filters or projections.
    """
    fields = inline(array(struct_column))
    return docs.drop(*docs.select(fields).columns).select("*", fields)
