"""Semi-joins and anti-joins for filtering documents by an id table of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from kinetrace.llm.scratch import materialise
from kinetrace.session import MAX_BROADCAST_ROWS, get_setting


def drop_documents(docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids_to_drop``."""
    return _filter_by_id(docs, ids_to_drop, "left_anti")


def keep_documents(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids_to_keep``."""
    return _filter_by_id(docs, ids_to_keep, "left_semi")


def _filter_by_id(docs: DataFrame, filter_ids: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting the id table if it is small enough to avoid shuffling the documents."""
    ids = materialise(filter_ids.select("doc_id").distinct(), "listed-ids")
    right = (
        broadcast(ids)
        if ids.count() <= get_setting(docs.sparkSession, MAX_BROADCAST_ROWS)
        else ids
    )
    return docs.join(right, docs["doc_id"] == ids["doc_id"], how)
