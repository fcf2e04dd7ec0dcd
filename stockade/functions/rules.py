"""Validation rules as column expressions.

A rule list is checked in order and the first failing rule names the reason,
the way a routine that raises on its first failed check behaves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_reason(*checks: tuple[Column, str]) -> Column:
    """Reason code of the first check whose condition is true, else NULL.

    A NULL condition counts as not failing, so write each condition so that
    it is true exactly when the rule is broken.
    """
    expr = F.lit(None).cast("string")
    for condition, reason in reversed(checks):
        expr = F.when(F.coalesce(condition, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def is_blank(col: Column) -> Column:
    """NULL, or empty once leading and trailing spaces (not tabs) are removed."""
    return col.isNull() | (F.btrim(col, F.lit(" ")) == F.lit(""))


def is_empty(col: Column) -> Column:
    """NULL or the empty string."""
    return col.isNull() | (col == F.lit(""))


def char_length(col: Column) -> Column:
    """Length in Unicode characters (Spark's ``char_length`` counts code points)."""
    return F.char_length(col)
