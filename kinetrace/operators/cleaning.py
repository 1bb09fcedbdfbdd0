"""Fit and apply feature preprocessing: drop constant columns, scale numbers, encode categories and align columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from kinetrace.functions import sql_text
from kinetrace.functions.cells import cast_to_category
from kinetrace.operators.count_maps import (
    count_maps,
    mapped_features,
    profile_counts,
    scale_counts,
)
from kinetrace.operators.frames import (
    collect_bounded,
    local_table,
    materialise_lookup,
    numeric_columns,
    union_all,
)
from kinetrace.operators.profiling import profile_columns
from kinetrace.operators.ranking import sorted_codes
from kinetrace.operators.skew import salted_join
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import write_table

# Placeholder category used to encode nulls.
NULL_TEXT = "nan"

_MAX_PROFILE_ROWS = 1_000_000
_PROFILE_SCHEMA = (
    "scope string, column_name string, row_count bigint, value_count bigint, "
    "min_value double, max_value double, varies boolean"
)


@dataclass(frozen=True)
class Cleaning:
    """Feature ranges and category codes, fitted separately for each scope, such as a game or a split.

    Attributes:
        profiles: Column profiles, keyed by scope and feature.
        codes: Lookup table with the ``code`` of each ``_scope``, ``_feature`` and ``_text``.
    """

    profiles: dict[str, dict[str, Row]]
    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, scope: Column, features: Sequence[str]) -> "Cleaning":
        """Fit ``features`` within each value of ``scope``. A count map expands to one feature per slug."""
        scoped_df = df.withColumn("_scope", scope)
        map_columns = count_maps(df)
        map_features = mapped_features(df, features)
        count_profiles = [
            profile_counts(scoped_df, "_scope", name).where(
                lit(name in features) | col("column_name").isin(*map_features)
            )
            for name in map_columns
            if name in features
            or any(column == name for column, _ in map_features.values())
        ]
        features = [
            name
            for name in features
            if name not in map_columns and name not in map_features
        ]
        numeric_features = set(numeric_columns(df, features))
        categories_sql = sql_text.sql_array(
            f"struct({sql_text.text(name)}, {_category_text_sql(df, name)})"
            for name in features
            if name not in numeric_features
        )
        categories_df = scoped_df.selectExpr(
            "_scope",
            f"inline(CAST({categories_sql} AS ARRAY<STRUCT<_feature: STRING, _text: STRING>>))",
        )
        profiles, codes = run_concurrently(
            df.sparkSession,
            lambda: _profiles_by_scope(
                union_all(
                    [profile_columns(scoped_df, ["_scope"], features), *count_profiles]
                )
            ),
            lambda: sorted_codes(categories_df, ["_scope", "_feature"], "_text"),
        )
        return cls(profiles, codes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Cleaning":
        """Load the fitted state written by ``save``."""
        profile_df = spark.read.schema(_PROFILE_SCHEMA).parquet(f"{path}/ranges")
        return cls(
            _profiles_by_scope(profile_df),
            materialise_lookup(spark.read.parquet(f"{path}/codes"), "codes"),
        )

    def save(self, path: str) -> None:
        """Write the ``ranges`` and ``codes`` tables under ``path``."""
        write_table(self.profile().coalesce(1), f"{path}/ranges")
        write_table(self.codes, f"{path}/codes")

    def profile(self) -> DataFrame:
        """Return the profile of every feature per ``scope``, including dropped features."""
        rows = [row for profiles in self.profiles.values() for row in profiles.values()]
        return local_table(self.codes.sparkSession, rows, _PROFILE_SCHEMA)

    def kept(self, scope: str) -> list[str]:
        """Return the features with at least two distinct values in ``scope``, in code-point order."""
        return sorted(
            name for name, row in self.profiles.get(scope, {}).items() if row.varies
        )

    def row_count(self, scope: str) -> int:
        """Return the number of rows that ``scope`` was fitted on."""
        return max(
            (row.row_count for row in self.profiles.get(scope, {}).values()), default=0
        )

    def apply(
        self, df: DataFrame, scope: Column, features: Sequence[str], keys: Sequence[str]
    ) -> DataFrame:
        """Return the ``keys`` columns and the ``features``, cleaned with the parameters fitted for each row's ``scope``.

        Numeric features are scaled to ``(x - min) / (max - min)`` without clipping. Categories are replaced by
        their codes, or null if unseen. A feature that was dropped from or missing in a scope is 0 there, so
        passing one scope's retained features aligns the other scopes to it. Count maps remain map columns.
        """
        map_features = mapped_features(df, features)
        features = [name for name in features if name not in map_features]
        scoped_df = df.withColumn("_scope", scope).selectExpr(
            "*", f"{self._ranges(features)} AS _ranges"
        )
        select_exprs = []
        for index, name in enumerate(features):
            profiles = {
                scope_name: profile
                for scope_name in self.profiles
                if (profile := self._fit(scope_name, name))
            }
            if any(profile.min_value is None for profile in profiles.values()):
                value_sql = f"_code{index}"
                scoped_df = self._join_codes(scoped_df, name, value_sql)
            else:
                halved_sql = f"{sql_text.finite_or_null(sql_text.quoted(name))} * 0.5D"
                value_sql = (
                    f"({halved_sql} - _ranges[{2 * index}]) / _ranges[{2 * index + 1}]"
                )
            if not profiles:
                value_sql = "0"
            elif len(profiles) < len(self.profiles):
                value_sql = f"IF(array_contains({sql_text.sql_string_array(profiles)}, _scope), {value_sql}, 0)"
            select_exprs.append(f"{value_sql} AS {sql_text.quoted(name)}")
        for column, ranges in self._count_ranges(map_features).items():
            scoped_df = scoped_df.withColumn(
                column, scale_counts(df.sparkSession, "_scope", column, ranges)
            )
            select_exprs.append(sql_text.quoted(column))
        return scoped_df.selectExpr(*map(sql_text.quoted, keys), *select_exprs)

    def _count_ranges(
        self, map_features: dict[str, tuple[str, str]]
    ) -> dict[str, dict]:
        """Return the minimum and maximum of the non-constant ``map_features``, keyed by map column, scope and slug."""
        ranges: dict[str, dict] = {}
        for name, (column, slug) in map_features.items():
            by_scope = ranges.setdefault(column, {})
            for scope in self.profiles:
                if profile := self._fit(scope, name):
                    by_scope.setdefault(scope, {})[slug] = (
                        profile.min_value,
                        profile.max_value,
                    )
        return ranges

    def _fit(self, scope: str, feature: str) -> Row | None:
        profile = self.profiles[scope].get(feature)
        return profile if profile and profile.varies else None

    def _ranges(self, features: Sequence[str]) -> str:
        """Build the SQL for an array with the minimum and range width of each feature in a row's scope.

        Both are halved, which prevents overflow on very wide ranges without changing the result.
        """
        cases = []
        for scope in self.profiles:
            scaling_params = []
            for profile in (self._fit(scope, name) for name in features):
                low, high = (
                    (profile.min_value, profile.max_value)
                    if profile and profile.min_value is not None
                    else (0, 1)
                )
                scaling_params += [low / 2, high / 2 - low / 2]
            cases.append(
                f"WHEN {sql_text.text(scope)} THEN {sql_text.sql_array(map(sql_text.number, scaling_params))}"
            )
        return f"CASE _scope {' '.join(cases)} END" if cases else "NULL"

    def _join_codes(self, df: DataFrame, feature: str, output_column: str) -> DataFrame:
        codes = self.codes.where(col("_feature") == feature).selectExpr(
            "_scope", "_text", f"code AS {output_column}"
        )
        text_df = df.withColumn("_text", expr(_category_text_sql(df, feature)))
        return _with_codes(text_df, codes, ["_scope", "_text"])


def encode_text(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add an ordinal encoding of ``column`` based on its sorted distinct values, even if the column is constant."""
    text_df = df.withColumn("_text", expr(_category_text_sql(df, column)))
    codes = sorted_codes(text_df, [], "_text").withColumnRenamed("code", output_column)
    return _with_codes(text_df, codes, ["_text"])


def sort_columns(df: DataFrame) -> DataFrame:
    """Sort the columns of ``df`` by name, in code-point order."""
    return df.selectExpr(*map(sql_text.quoted, sorted(df.columns)))


def _with_codes(
    text_df: DataFrame, codes: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left-join the category codes. A file-backed lookup is too large to broadcast, so skewed keys are salted."""
    if codes.inputFiles():
        return salted_join(
            text_df,
            codes,
            join_keys,
            struct(*map(sql_text.quoted, _hashable_columns(text_df))),
            "left",
        ).drop("_text")
    return text_df.join(codes, join_keys, "left").drop("_text")


def _hashable_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if "map<" not in dtype]


def _profiles_by_scope(profile_df: DataFrame) -> dict[str, dict[str, Row]]:
    profiles: dict[str, dict[str, Row]] = {}
    for row in collect_bounded(
        profile_df, _MAX_PROFILE_ROWS, "pairs of scope and feature"
    ):
        profiles.setdefault(row[0], {})[row.column_name] = row
    return profiles


def _category_text_sql(df: DataFrame, name: str) -> str:
    dtype = df.schema[name].dataType.simpleString()
    return f"coalesce({cast_to_category(sql_text.quoted(name), dtype)}, '{NULL_TEXT}')"
