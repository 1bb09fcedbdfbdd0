"""Shared test helpers for writing small tables and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kinetrace.models.binning import Block, to_bins
from kinetrace.sources.tables import SCHEMAS
from kinetrace.study import MODALITIES

TABLES = (*SCHEMAS, *(modality.stats_table for modality in MODALITIES))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def write_filtered_study(
    study_dir: str, output_dir: Path, table_name: str, condition: str
) -> str:
    """Copy the tables in ``study_dir`` to ``output_dir``, filtering ``table_name`` by ``condition``."""
    for name in TABLES:
        table = run_sql(
            f"FROM {name} WHERE {condition if name == table_name else 'true'}",
            study_dir,
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_type_name(dtype) for dtype in actual.schema.types] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if "double" not in str(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values, expected_values = (
            actual[name].to_pylist(),
            expected[name].to_pylist(),
        )
        if name in exact_columns:
            differences = [
                pair
                for pair in zip(actual_values, expected_values)
                if pair[0] != pair[1]
            ]
            assert (
                not differences
            ), f"{name}: {len(differences)} differ, such as {differences[:3]}"
        else:
            assert actual[name].null_count == expected[name].null_count, name
            actual_values, expected_values = np.array(
                actual_values, dtype=float
            ), np.array(expected_values, dtype=float)
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) from a small DataFrame as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def make_block(values: np.ndarray, classes: np.ndarray) -> tuple[Block, np.ndarray]:
    """Return a block built from ``values`` (one row per feature) and its bin edges (one bin per integer)."""
    bin_edges = np.tile(np.arange(255) + 0.5, (len(values), 1))
    return (
        Block(
            np.arange(len(classes)),
            classes,
            to_bins(values.T, bin_edges),
            values.astype(float),
        ),
        bin_edges,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _type_name(dtype: pa.DataType) -> str:
    return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)
