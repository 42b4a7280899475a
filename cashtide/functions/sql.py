"""Helpers for building DataFrame columns from SQL strings."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: str | float | date) -> str:
    """Format a Python value as a Spark SQL literal of the matching type."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value:%Y-%m-%d}'"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keys, for use in ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, *projections: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. Projections are applied in order, so each can reference columns from earlier ones."""
    for projection in projections:
        df = df.withColumns(
            {name: expr(expression) for name, expression in projection.items()}
        )
    return df


def select_converted(
    df: DataFrame,
    keep_cols: Sequence[str],
    columns: Mapping[str, tuple[str, str]],
    convert: Callable[[str, str], str],
) -> DataFrame:
    """Select ``keep_cols``, then one named column per ``(source, data_type)`` in ``columns``, built by ``convert``.

    The conversion is applied once per data type to an array of its sources, because dozens of copies of the
    expression would make a single generated method too large for the JVM to compile.
    """
    sources_by_type: dict[str, list[str]] = {}
    output_exprs = []
    for name, (source, data_type) in columns.items():
        sources_by_type.setdefault(data_type, []).append(source)
        output_exprs.append(
            f"get(`_{data_type}`, {len(sources_by_type[data_type]) - 1}) AS `{name}`"
        )
    array_exprs = [
        f"transform(array({', '.join(sources)}), entry -> {convert('entry', data_type)}) AS `_{data_type}`"
        for data_type, sources in sources_by_type.items()
    ]
    return df.selectExpr(*keep_cols, *array_exprs).selectExpr(*keep_cols, *output_exprs)


def with_feature_vector(df: DataFrame, feature_exprs: Iterable[str]) -> DataFrame:
    """Assemble numeric expressions into an MLlib vector column named ``features``.

    Whole-stage codegen would inline them into a method too large for the JIT, and inside a lambda they would be
    interpreted. The no-op ``filter`` lambda makes Spark generate short methods for this projection instead.
    """
    double_exprs = ", ".join(f"double({expression})" for expression in feature_exprs)
    array_expr = f"concat(array({double_exprs}), filter(array(0D), entry -> false))"
    return df.withColumn("features", array_to_vector(expr(array_expr)))
