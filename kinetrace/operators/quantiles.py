"""Exact and approximate quartiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    size,
    sort_array,
    try_divide,
    when,
)

from kinetrace.functions import sql_text
from kinetrace.functions.statistics import FIVE_NUMBER_SUMMARY, QUARTILES, interpolate
from kinetrace.operators.frames import Lookup
from kinetrace.session import MAX_GROUP_ROWS, get_setting

# Each pass locates a target rank among this many evenly spaced quantiles of the remaining candidates.
# The sketch and its input samples use a resolution several times higher.
_GRID_STEPS = 256
_SKETCH_ACCURACY = _MARKS_PER_RUN = 4 * _GRID_STEPS

# Bracket columns that are constant across passes, and the full set that describes a bracket within a pass.
_TARGET_COLUMNS = ["min", "max", "_statistic", "_position", "_runs"]
_BRACKET_COLUMNS = [*_TARGET_COLUMNS, "_stride", "_low", "_high"]


def approximate_quartiles(
    df: DataFrame, keys: Sequence[str], rank_error: float
) -> DataFrame:
    """Count each group's non-null ``value`` entries and estimate their quartiles with a sketch.

    Each estimate is an actual value whose rank is off by at most ``rank_error`` times the count.
    """
    sketch = percentile_approx("value", list(QUARTILES.values()), int(2 / rank_error))
    return (
        df.groupBy(*keys)
        .agg(F.count("value").alias("value_count"), sketch.alias("_quartiles"))
        .withColumns(
            {name: get("_quartiles", index) for index, name in enumerate(QUARTILES)}
        )
        .drop("_quartiles")
    )


def exact_five_numbers(sorted_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's min, exact interpolated quartiles and max from its sorted ``value`` arrays.

    Avoids sorting or collecting whole groups. A sketch of evenly spaced samples from each run narrows a
    bracket around each quartile, about 40x per pass, until the values strictly inside fit in one task.
    Values equal to a bracket bound are only counted, so ties add no cost.
    """
    sorted_runs = sorted_runs.select(*keys, "value").where(size("value") > 0)
    max_rows = get_setting(sorted_runs.sparkSession, MAX_GROUP_ROWS)
    group_stats = sorted_runs.groupBy(*keys).agg(
        F.count("*").alias("_runs"),
        F.sum(size("value")).alias("_at_most"),
        F.min(element_at("value", 1)).alias("min"),
        F.max(element_at("value", -1)).alias("max"),
    )
    quartile_map = create_map(
        *(lit(item) for pair in QUARTILES.items() for item in pair)
    )
    initial_brackets = group_stats.select(
        "*", explode(quartile_map).alias("_statistic", "_fraction")
    ).withColumns(
        {
            "_position": (col("_at_most") - 1) * col("_fraction"),
            "_low": col("min"),
            "_high": col("max"),
        }
    )
    brackets = Lookup.of(initial_brackets, "quartile-brackets")
    while not brackets.rows.where(col("_at_most") > max_rows).isEmpty():
        brackets = Lookup.of(
            _narrow_brackets(_clip_to_brackets(sorted_runs, brackets.side, keys), keys),
            "quartile-brackets",
        )

    def get_value_at_rank(rank: Column) -> Column:
        offset = rank - col("_before")
        return (
            when(offset < 0, col("_low"))
            .when(offset >= size("_inside"), col("_high"))
            .otherwise(get("_inside", offset.cast("int")))
        )

    position = col("_position")
    return (
        _clip_to_brackets(sorted_runs, brackets.side, keys)
        .groupBy(*keys, *_BRACKET_COLUMNS)
        .agg(
            F.sum("_before").alias("_before"),
            sort_array(flatten(collect_list("_inside"))).alias("_inside"),
        )
        .withColumn(
            "_found",
            interpolate(
                get_value_at_rank(floor(position)),
                get_value_at_rank(ceil(position)),
                position,
            ),
        )
        .groupBy(*keys, "min", "max")
        .pivot("_statistic", list(QUARTILES))
        .agg(F.max("_found"))
        .select(*keys, *FIVE_NUMBER_SUMMARY)
    )


def _clip_to_brackets(
    sorted_runs: DataFrame, brackets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Binary search each run for the values strictly ``_inside`` each bracket and the count ``_before`` them."""
    search_steps = sql_text.sql_array(2**power for power in range(30, -1, -1))

    def build_count_sql(condition: str) -> str:
        return f"aggregate({search_steps}, 0, (n, step) -> IF(get(value, n + step - 1) {condition}, n + step, n))"

    return (
        sorted_runs.join(brackets, list(keys))
        .selectExpr(
            "*",
            f"{build_count_sql('<= _low')} AS _before",
            f"{build_count_sql('< _high')} AS _end",
        )
        .withColumn(
            "_stride",
            expr(f"int(greatest(_at_most div (_runs * {_MARKS_PER_RUN}), 1))"),
        )
        .selectExpr(
            *keys,
            *_BRACKET_COLUMNS,
            "_before",
            "slice(value, _before + 1, greatest(_end - _before, 0)) AS _inside",
        )
    )


def _narrow_brackets(clipped_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tighten each bracket to the grid points guaranteed to enclose its target rank."""
    samples_sql = (
        "transform(sequence(0, size(_inside), _stride), at -> get(_inside, at))"
    )
    probabilities = sql_text.sql_array(
        sql_text.number(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1)
    )
    sketch_df = (
        clipped_df.selectExpr(
            *keys,
            *_BRACKET_COLUMNS,
            "_before",
            "size(_inside) AS _count",
            f"posexplode_outer({samples_sql})",
        )
        .groupBy(*keys, *_BRACKET_COLUMNS)
        .agg(
            *(
                expr(f"sum(IF(pos = 0, {name}, NULL)) AS {name}")
                for name in ("_before", "_count")
            ),
            expr(
                f"percentile_approx(col, {probabilities}, {_SKETCH_ACCURACY}) AS _grid"
            ),
        )
    )

    # Values skipped by sampling can shift a rank by this much; one extra grid step covers the sketch error.
    max_rank_error = col("_runs") * (col("_stride") - 1)
    offset = col("_position") - col("_before")
    count = col("_count")
    low_index = (
        floor(try_divide((floor(offset) - max_rank_error) * _GRID_STEPS, count)) - 1
    )
    high_index = (
        ceil(try_divide((ceil(offset) + 1 + max_rank_error) * _GRID_STEPS, count)) + 1
    )
    low = when(
        low_index >= 0, get("_grid", least(low_index, lit(_GRID_STEPS)).cast("int"))
    )
    high = when(
        high_index <= _GRID_STEPS,
        get("_grid", greatest(high_index, lit(0)).cast("int")),
    )
    return sketch_df.select(
        *keys,
        *_TARGET_COLUMNS,
        coalesce(low, "_low").alias("_low"),
        coalesce(high, "_high").alias("_high"),
        floor(4 * max_rank_error + 5 * count / _GRID_STEPS).alias("_at_most"),
    )
