"""Reading one table written in an older and a newer column layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform_schema(old_rows: DataFrame, new_rows: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """One table from both layouts: columns the old layout lacks get their default.

    The layouts are read separately, so a real NULL in a new-layout row is
    kept as NULL rather than mistaken for a missing column.
    """
    filled = old_rows
    for name, value in defaults.items():
        if name not in old_rows.columns:
            filled = filled.withColumn(name, value)
    return new_rows.unionByName(filled, allowMissingColumns=True)
