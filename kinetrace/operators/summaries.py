"""Bucket summaries: nine statistics per numeric channel, mode and counts per category column."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    try_divide,
)

from kinetrace.functions import sql_text
from kinetrace.functions.cells import cast_to_category, slugify
from kinetrace.functions.statistics import (
    FIVE_NUMBER_SUMMARY,
    STATISTICS,
    moment_statistics,
    sorted_quantile,
)
from kinetrace.operators.frames import materialise_lookup, union_all
from kinetrace.operators.quantiles import exact_five_numbers
from kinetrace.operators.slicing import SLICE, Sliced
from kinetrace.sources.storage import materialise

# Maps each category column to the slugs that get a count column, or to None if its cardinality is too high.
Vocabulary = Mapping[str, Sequence[str] | None]

MAX_COUNT_COLUMNS = 500

_PACKED_COLUMNS = ("_channels", "_modes", "_counts")
_MODE_SQL = "min(struct(-occurrences AS rarity, category))"


@dataclass(frozen=True)
class Summary:
    """Summaries of every non-empty bucket, available in long, packed and wide formats.

    Each DataFrame in ``tallies`` covers a subset of the buckets. It has one row per bucket and channel,
    and one per bucket, category column and value; ``column_no`` indexes channels first. Each DataFrame
    is reshaped separately, which preserves its partitioning and avoids another shuffle.
    """

    tallies: list[DataFrame]
    group: list[str]
    channels: list[str]
    categories: list[str]

    def statistics(self) -> DataFrame:
        """Return one row per bucket and ``channel`` with the nine statistics."""
        channel = self._column_name.alias("channel")
        return self._shape(
            lambda df: df.where(self._is_channel).select(
                *self.group, channel, *STATISTICS
            )
        )

    def modes(self) -> DataFrame:
        """Return the mode per bucket and category column, breaking ties by the smallest value."""
        return self._shape(
            lambda df: df.where(~self._is_channel)
            .groupBy(*self.group, self._column_name.alias("column_name"))
            .agg(
                F.expr(f"{_MODE_SQL}.category AS mode_value"),
                F.max("occurrences").alias("mode_count"),
            )
        )

    def counts(self) -> DataFrame:
        """Count occurrences per bucket, category column and observed ``slug``, merging values that share a slug."""
        return self._shape(
            lambda df: df.where(col("category").isNotNull())
            .groupBy(*self.group, self._column_name.alias("column_name"), "slug")
            .agg(F.sum("occurrences").alias("occurrences"))
        )

    def packed(self) -> DataFrame:
        """Return one row per bucket with all its features in three arrays, which is cheap to plan, join and store."""
        channel_count = len(self.channels)
        indices = range(channel_count, len(self._columns))
        # Avoid FILTER clauses: Spark drops them when it merges the partial and final stages of a sort aggregate.
        modes = (
            f"min(IF(column_no = {index}, leader, NULL)).category" for index in indices
        )
        entries = (
            f"IF(column_no = {index} AND slug IS NOT NULL, (slug, occurrences), NULL)"
            for index in indices
        )
        arrays = (
            f"sort_array(collect_list(IF(column_no < {channel_count}, statistics, NULL)))",
            sql_text.sql_array(modes, "string"),
            sql_text.sql_array(
                (f"map_from_entries(collect_list({entry}))" for entry in entries),
                "map<string, bigint>",
            ),
        )
        return self._shape(
            lambda df: df.groupBy(*self.group, "column_no", "slug")
            .agg(
                F.expr(
                    f"first(struct(column_no, {', '.join(STATISTICS)})) AS statistics"
                ),
                F.expr(f"{_MODE_SQL} AS leader"),
                F.sum("occurrences").alias("occurrences"),
            )
            .groupBy(*self.group)
            .agg(
                *(
                    F.expr(array).alias(name)
                    for array, name in zip(arrays, _PACKED_COLUMNS)
                )
            )
        )

    def vocabulary_of(self, packed: DataFrame) -> Vocabulary:
        """Build the vocabulary of slugs that occur in ``packed``."""
        name_expr = f"{sql_text.sql_string_array(self.categories)}[pos] AS column_name"
        counts_df = packed.select(posexplode("_counts"))
        return fit_vocabulary(
            counts_df.selectExpr(name_expr, "explode(map_keys(col)) AS slug")
        )

    def wide(
        self,
        vocabulary: Vocabulary,
        absent: int | None = 0,
        packed: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per bucket with ``CHANNEL_STATISTIC``, ``COLUMN_mode`` and the ``count_columns``.

        Args:
            vocabulary: The slugs to count.
            absent: Fill value for slugs that do not occur in a bucket.
            packed: Output of ``packed()`` to reuse, if it has been persisted or given extra columns.
        """
        packed = self.packed() if packed is None else packed
        statistics = (
            f"_channels[{i}].{statistic} AS {sql_text.quoted(f'{channel}_{statistic}')}"
            for i, channel in enumerate(self.channels)
            for statistic in STATISTICS
        )
        modes = (
            f"_modes[{i}] AS {sql_text.quoted(f'{name}_mode')}"
            for i, name in enumerate(self.categories)
        )
        counts = (
            column
            for name, slugs in vocabulary.items()
            for column in count_columns(
                name, f"_counts[{self.categories.index(name)}]", slugs, absent
            )
        )
        return packed.selectExpr(
            f"* EXCEPT ({', '.join(_PACKED_COLUMNS)})", *statistics, *modes, *counts
        )

    @property
    def _columns(self) -> list[str]:
        return [*self.channels, *self.categories]

    @property
    def _column_name(self) -> Column:
        return F.expr(f"{sql_text.sql_string_array(self._columns)}[column_no]")

    @property
    def _is_channel(self) -> Column:
        return col("column_no") < len(self.channels)

    def _shape(self, reshape: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return union_all(map(reshape, self.tallies)).drop(SLICE)


def summarise(
    samples: Sliced, channels: Sequence[str], categories: Sequence[str] = ()
) -> Summary:
    """Summarise distinct samples per ``bucket_no``, over finite numbers and non-null categories.

    Each slice sorts its values locally, which gives the quartiles of any bucket contained in one slice.
    For a bucket that spans slices, the sorted runs are materialised and searched without being merged.
    """
    group_by = [*samples.partition, "bucket_no"]
    dtypes = dict(samples.rows.dtypes)
    channel_exprs = [
        sql_text.finite_or_null(sql_text.quoted(name)) for name in channels
    ]
    category_exprs = [
        cast_to_category(sql_text.quoted(name), dtypes[name]) for name in categories
    ]
    local_quantiles = {
        name: sorted_quantile(col("value"), q)
        for name, q in FIVE_NUMBER_SUMMARY.items()
    }
    runs_df = _sorted_runs(samples.rows, group_by, channel_exprs, category_exprs)
    run_dfs = [runs_df.withColumns(local_quantiles)]
    if samples.splits_leading_values:
        is_dense = samples.shares_leading_value
        keys = [*group_by, "column_no"]
        dense_df = materialise(
            runs_df.where(is_dense).withColumn(SLICE, lit("")), "dense-buckets"
        )
        quartiles_df = materialise_lookup(
            exact_five_numbers(dense_df, keys), "dense-quartiles"
        )
        run_dfs = [
            run_dfs[0].where(~is_dense),
            dense_df.join(quartiles_df, keys, "left"),
        ]
    return Summary(
        [_aggregate_runs(df, group_by) for df in run_dfs],
        group_by,
        list(channels),
        list(categories),
    )


def count_column(name: str, slug: str) -> str:
    """Return the name of the count column for ``slug`` in the category column ``name``."""
    return f"{name}_count_{slug}"


def count_columns(
    name: str, count_map: str, slugs: Sequence[str] | None, absent: int | None
) -> list[str]:
    """Build ``NAME_count_SLUG`` SQL per slug from ``count_map``. Free-text columns keep the map as ``NAME_counts``."""
    if slugs is None:
        return [f"{count_map} AS {sql_text.quoted(f'{name}_counts')}"]
    fill_value = "NULL" if absent is None else absent
    return [
        f"coalesce({count_map}[{sql_text.text(slug)}], {fill_value}) AS {sql_text.quoted(count_column(name, slug))}"
        for slug in slugs
    ]


def statistic_columns(channels: Sequence[str]) -> list[str]:
    """Return the wide-format column names for the statistics of ``channels``."""
    return [
        f"{channel}_{statistic}" for channel in channels for statistic in STATISTICS
    ]


def stack_statistics(
    wide_df: DataFrame, keys: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    """Unpivot a wide table into one row per ``channel`` with the nine statistics."""
    values = sql_text.sql_array(map(sql_text.quoted, statistic_columns(channels)))
    statistics = [
        f"_values[pos * {len(STATISTICS)} + {i}] AS {name}"
        for i, name in enumerate(STATISTICS)
    ]
    return (
        wide_df.selectExpr(*keys, f"{values} AS _values")
        .selectExpr(
            "*", f"posexplode({sql_text.sql_string_array(channels)}) AS (pos, channel)"
        )
        .selectExpr(*keys, "channel", *statistics)
    )


def fit_vocabulary(slugs_df: DataFrame) -> Vocabulary:
    """Collect the sorted slugs per ``column_name``, or None for a column with more than ``MAX_COUNT_COLUMNS``."""
    distinct_df = slugs_df.select("column_name", "slug").distinct()
    slug_rows = distinct_df.take(MAX_COUNT_COLUMNS + 1)
    vocabulary: dict[str, list[str] | None] = {}
    if len(slug_rows) > MAX_COUNT_COLUMNS:
        cardinalities = distinct_df.groupBy("column_name").count().collect()
        vocabulary = {
            name: None
            for name, cardinality in cardinalities
            if cardinality > MAX_COUNT_COLUMNS
        }
        slug_rows = distinct_df.where(~col("column_name").isin(*vocabulary)).collect()
    for name, slug in sorted(slug_rows):
        vocabulary.setdefault(name, []).append(slug)
    return vocabulary


def _sorted_runs(
    df: DataFrame, keys: list[str], channels: list[str], categories: list[str]
) -> DataFrame:
    """Collect a channel's sorted ``value`` array or a category column's ``category`` array per group and ``column_no``.

    ``channels`` and ``categories`` are SQL expressions. One aggregate collects them all independently, so the cost
    does not depend on category combinations. Each group lies within one slice, which bounds the array sizes.
    """
    # Project first: aggregate arguments are interpreted, whereas a projection uses code generation.
    names = [f"_cell{i}" for i in range(len(channels) + len(categories))]
    projected_df = df.selectExpr(
        *keys,
        *(f"{expr} AS {name}" for expr, name in zip([*channels, *categories], names)),
    )
    list_exprs = [f"collect_list({name})" for name in names]
    # Unlike a cast, slice() keeps the elements non-nullable, so numbers are sorted without boxing.
    empty_doubles = "slice(array(0D), 1, 0)"
    empty_strings = sql_text.sql_array([], "string")
    struct_exprs = [
        *(
            f"({expr} AS value, {empty_strings} AS category)"
            for expr in list_exprs[: len(channels)]
        ),
        *(
            f"({empty_doubles} AS value, {expr} AS category)"
            for expr in list_exprs[len(channels) :]
        ),
    ]
    return (
        projected_df.sortWithinPartitions(*keys)
        .groupBy(*keys)
        .agg(F.expr(sql_text.sql_array(struct_exprs)).alias("_lists"))
        .select(*keys, posexplode_outer("_lists").alias("column_no", "_list"))
        .select(
            *keys,
            "column_no",
            sort_array("_list.value").alias("value"),
            "_list.category",
        )
    )


def _aggregate_runs(runs_df: DataFrame, group_by: list[str]) -> DataFrame:
    """Aggregate runs annotated with their bucket's quartiles into statistics and per-category counts."""
    scale = col("max") - col("min")
    powers = {
        f"_sum{power}": " * ".join(["_deviation"] * power) for power in range(1, 5)
    }
    moments = moment_statistics(
        col("occurrences"), col("p50"), scale, list(map(col, powers))
    )
    keys = [*group_by, "column_no"]
    # One of a run's two arrays is always empty, so exploding both does not produce a cross product.
    return (
        runs_df.select(
            *keys,
            *FIVE_NUMBER_SUMMARY,
            "value",
            explode_outer("category").alias("category"),
        )
        .select(
            *keys,
            *FIVE_NUMBER_SUMMARY,
            "category",
            explode_outer("value").alias("value"),
        )
        .withColumn("_deviation", try_divide(col("value") - col("p50"), scale))
        .groupBy(*keys, "category")
        .agg(
            (count("value") + count("category")).alias("occurrences"),
            *(F.max(name).alias(name) for name in FIVE_NUMBER_SUMMARY),
            *(F.expr(f"sum({product}) AS {name}") for name, product in powers.items()),
        )
        .withColumns({**moments, "slug": slugify(col("category"))})
        .drop(*powers)
    )
