"""Lenient parsing of raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def number_or_null(text: Column) -> Column:
    """Trimmed text read as a decimal number; null for anything else, 'NaN', 'Infinity' and '5d' included."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), trimmed.try_cast("double"))


def number_or_default(text: Column, default: float = 0.0) -> Column:
    """``cast_or_default``: unreadable text (empty, 'n/a') becomes ``default``."""
    return F.coalesce(number_or_null(text), F.lit(default))


def band(value: Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the first strict upper bound the value is below; the last label otherwise."""
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(value < edge, label) if expr is None else expr.when(value < edge, label)
    return expr.otherwise(labels[len(edges)])
