"""SQL fragments for projections with hundreds of columns.

Spark parses a fragment in one call, whereas building a ``Column`` takes one JVM call per operator.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float) -> str:
    """Format a finite ``value`` as a double literal without losing precision."""
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    """Format a string literal. Values that are not identifiers are hex-encoded to avoid escaping."""
    return (
        f"'{value}'" if value.isidentifier() else f"string(X'{value.encode().hex()}')"
    )


def sql_array(items: Iterable[object], element_type: str | None = None) -> str:
    """Build an array from SQL fragments. If given, ``element_type`` applies even when the array is empty."""
    array_expr = f"array({', '.join(map(str, items))})"
    return (
        f"CAST({array_expr} AS ARRAY<{element_type}>)" if element_type else array_expr
    )


def sql_string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return sql_array(map(text, values), "string")


def finite_or_null(value: str) -> str:
    """Cast ``value`` to double, converting NaN and infinite values to null."""
    return f"IF(abs(double({value})) < double('Infinity'), double({value}), NULL)"


def euclidean_norm(components: Iterable[str]) -> str:
    """Compute the Euclidean norm of a vector, or null if any component is null."""
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
