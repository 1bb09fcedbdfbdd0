"""Split a table into contiguous chunks of similar size."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from kinetrace.sources.storage import publish_if_changed, write_table


def plan_chunks(
    df: DataFrame, position: Column, chunk_count: int, output_dir: str
) -> list[Column]:
    """Return one range predicate on the integer ``position`` per chunk. Every row matches exactly one.

    The bounds are persisted as ``portion_bounds`` in ``output_dir``, so a restart produces the same chunks.
    """
    spark = df.sparkSession
    bounds_df = df.agg(
        percentile_approx(
            position, [(i + 1) / chunk_count for i in range(chunk_count)], 1000
        ).alias("ends")
    )
    bounds_path = publish_if_changed(
        spark, f"{output_dir}/portion_bounds", lambda path: write_table(bounds_df, path)
    )
    bounds = (
        spark.read.schema(bounds_df.schema).parquet(bounds_path).first().ends
        or [0] * chunk_count
    )[:-1]
    bound_predicates = [lit(False), *(position <= bound for bound in bounds), lit(True)]
    return [upper & ~lower for lower, upper in pairwise(bound_predicates)]
