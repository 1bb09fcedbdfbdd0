"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, sanitise and pack.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the
corpus tables. Every stage except the last preserves its input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kinetrace.llm.corpus import read_benchmark, read_documents
from kinetrace.llm.decontamination import drop_contaminated
from kinetrace.llm.jaccard_join import drop_near_duplicates
from kinetrace.llm.packing import packing_layout
from kinetrace.llm.quality_classifier import fit_on_training_labels
from kinetrace.llm.sanitisation import sanitise_text_column
from kinetrace.llm.scratch import materialise_and_clean_up


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no usable labels, keep all rows.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together.
    """
    return fit_on_training_labels(spark, docs, sf_dir).accepted(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Rows with no words or a null id are kept unclustered. Rows with the same id and text are reduced to one.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Rows with null text have no words and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data (PII) and the terms that reveal it, recomputing ``n_chars`` where the text changes.

    No rows are dropped, null text stays null, and duplicate rows are masked identically.
    """
    derived_columns = (
        {"n_chars": lambda text: length(text).cast("long")}
        if "n_chars" in docs.columns
        else {}
    )
    return sanitise_text_column(docs, derived_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, with one row per segment. Null text is a single EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise_and_clean_up(partial(stage, spark, docs, sf_dir), name)
    return docs
