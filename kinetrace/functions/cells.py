"""Strict parsing of CSV cells and formatting of category names.

Spark's casts accept values that are invalid in a recording (``1d``, ``Infinity``, ``yes``), so each
cast is guarded by a pattern. The parsers return SQL fragments.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lower, translate

from kinetrace.functions.sql_text import finite_or_null

# Formats the loggers use for numbers, booleans and missing values.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
TRUE, FALSE = "True", "False"
MISSING_VALUES = ("", "NaN")


def trim_to_null(cell: str) -> str:
    """Trim spaces from ``cell`` and convert missing-value markers to null."""
    return f"IF(trim({cell}) IN {MISSING_VALUES}, NULL, trim({cell}))"


def try_cast_cell(cell: str, data_type: str) -> str:
    """Cast a non-empty cell to the SQL type ``data_type``, or to null if it is invalid for that type."""
    cast_exprs = {
        "double": f"IF({cell} RLIKE r'{DECIMAL_PATTERN}', {finite_or_null(cell)}, NULL)",
        "bigint": f"IF({cell} RLIKE r'{INTEGER_PATTERN}', try_cast({cell} AS BIGINT), NULL)",
        "boolean": f"CASE {cell} WHEN '{TRUE}' THEN true WHEN '{FALSE}' THEN false END",
        "string": cell,
    }
    return cast_exprs[data_type]


def cast_to_category(value: str, data_type: str) -> str:
    """Cast a value of SQL type ``data_type`` to a category string, formatting booleans as in the recordings."""
    if data_type == "boolean":
        return f"CASE {value} WHEN true THEN '{TRUE}' WHEN false THEN '{FALSE}' END"
    return f"string({value})"


def slugify(category: Column) -> Column:
    """Normalise a category for use in a column name: replace spaces and slashes with ``_``, then lowercase."""
    return lower(translate(category, " /", "__"))
