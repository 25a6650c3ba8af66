"""Helpers for building columns from SQL expressions, plus the rounding and exact arithmetic used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnExpr = str | Column


def as_column(expr: ColumnExpr) -> Column:
    """Convert a SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(expr) if isinstance(expr, str) else expr


def to_aliased_columns(**exprs: ColumnExpr) -> list[Column]:
    """Return one aliased column per expression, for use in ``select`` and ``agg``."""
    return [as_column(expr).alias(name) for name, expr in exprs.items()]


def with_columns(rows: DataFrame, /, **exprs: ColumnExpr) -> DataFrame:
    """Add or replace one column per expression."""
    return rows.withColumns({name: as_column(expr) for name, expr in exprs.items()})


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def double_literal(value: float) -> str:
    """Format a SQL double literal; a plain ``0.978`` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def to_wide_decimal(int_expr: str) -> str:
    """Cast an integer expression to a 38-digit decimal so that its products stay exact."""
    return f"CAST({int_expr} AS DECIMAL(38, 0))"


def total(columns: Sequence[str]) -> str:
    """Return the row-wise sum of the expressions."""
    return f"({' + '.join(columns)})"


def count_nonzero(columns: Sequence[str]) -> str:
    """Return the row-wise count of nonzero expressions."""
    return total([f"IF({column} != 0, 1, 0)" for column in columns])


def round_even(value: str, places: int) -> str:
    """Round a double half to even. Adding zero normalizes ``-0.0`` to ``0.0``."""
    return f"(rint(({value}) * 1e{places}) / 1e{places} + 0D)"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide an integer by a positive integer, rounding half away from zero using exact arithmetic."""
    scale = 10**places
    scaled = f"(abs({to_wide_decimal(numerator)}) * {2 * scale} + {denominator}) DIV (2 * nullif({denominator}, 0))"
    return f"(signum({numerator}) * ({scaled}) / {scale} + 0D)"
