"""Evaluate expensive column expressions once per row.

Catalyst inlines a projected expression into every later expression and
pushed-down filter that refers to it. For cheap expressions that is free;
for JSON or time parsing it means evaluating the parser once per reference.
A one-row generator, ``inline(array(struct(...)))``, yields the same rows
and columns, but its output is opaque to those rewrites, so the expressions
inside it run exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``df.select(*keep, *columns)``, with ``columns`` computed once per row."""
    fields = [c.alias(name) for name, c in columns.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
