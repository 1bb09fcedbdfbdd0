"""A salted join that keeps partitions balanced when join keys are skewed."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_ROWS_PER_SALT = 500
# Salt at most the N most frequent keys; any other key holds less than 1/N of the rows.
_MAX_SALTED_KEYS = 2000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key), salting skewed keys to spread them across tasks.

    ``salt_by`` must vary within a key. ``df`` is read twice unless ``sizes`` provides the row
    ``count`` for each key. Falls back to a regular join if no key is skewed.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_sql = f"xxhash64({', '.join(join_keys)})"
    sizes = df.groupBy(*join_keys).count() if sizes is None else sizes
    skewed_keys = sizes.where(col("count") > _ROWS_PER_SALT).selectExpr(
        hash_sql, "count"
    )
    hashes_by_salt_count: dict[int, list[str]] = defaultdict(list)
    for key_hash, count in skewed_keys.orderBy(desc("count")).take(_MAX_SALTED_KEYS):
        hashes_by_salt_count[
            min(1 << (count // _ROWS_PER_SALT).bit_length(), shuffle_partitions)
        ].append(f"{key_hash}L")
    if not hashes_by_salt_count:
        return df.join(lookup_df, list(join_keys), how)

    cases = (
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in hashes_by_salt_count.items()
    )
    salt_count = expr(f"CASE {' '.join(cases)} ELSE 1 END")
    salted_df = df.withColumn("_piece", pmod(xxhash64(salt_by), salt_count).cast("int"))
    replicated_df = lookup_df.withColumn("_last", salt_count - 1).withColumn(
        "_piece", explode(sequence(lit(0), "_last"))
    )
    return salted_df.join(
        replicated_df.drop("_last"), [*join_keys, "_piece"], how
    ).drop("_piece")
