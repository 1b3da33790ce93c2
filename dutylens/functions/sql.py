"""Helpers for quoting identifiers, escaping literals and applying Spark SQL expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double(value: float | None) -> str:
    """Return a SQL double literal that preserves the full precision of ``value``."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Return a constant array of doubles, encoded as one JSON string so that long arrays parse quickly."""
    return f"from_json('{json.dumps([float(value) for value in values])}', 'array<double>')"


def alias_exprs(exprs: Mapping[str, str]) -> list[str]:
    """Return ``expr AS name`` for each entry."""
    return [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]


def records(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` generator that expands each input row into one row per name-to-expression mapping."""
    structs = (f"struct({', '.join(alias_exprs(row))})" for row in rows)
    return f"inline(array({', '.join(structs)}))"


def with_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def aggregate(df: DataFrame, keys: Iterable[str], /, **exprs: str) -> DataFrame:
    """Group by ``keys`` and compute aggregates, each given as a SQL expression."""
    return df.groupBy(*map(quoted, keys)).agg(*map(F.expr, alias_exprs(exprs)))


def add_pushdown_barrier(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Block predicate pushdown so that later filters reuse the expensive ``columns`` instead of recomputing them.

    Catalyst pushes a filter down by inlining the expression of each column it references, once per
    reference. It cannot push past a generator, so the columns are passed through a single-row one.
    """
    temp_names = {name: f"_once_{index}" for index, name in enumerate(columns)}
    generated_df = df.selectExpr(
        "*",
        records([{temp_name: quoted(name) for name, temp_name in temp_names.items()}]),
    )
    return with_columns(generated_df, **temp_names).drop(*temp_names.values())
