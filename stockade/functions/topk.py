"""Top-n over a log whose rows may be delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockade.functions.ordering import top_n_with_position


def top_n_distinct(df: DataFrame, key: str, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The n first distinct ``key`` values under ``order``, with their rank.

    Copies of a row share its key and its sort values, so they sit next to
    each other in the order.  The first m rows hold the first n distinct keys
    as soon as they hold n distinct keys at all; m starts at 2n and doubles
    until that is true or the table is exhausted.  Each probe is a top-m
    merge of m rows, never a shuffle of the whole log.
    """
    m = max(2 * n, 16)
    while True:
        head = df.orderBy(*order).limit(m)
        found = head.select(F.count_distinct(F.col(key)).alias("k"), F.count(F.lit(1)).alias("r")).first()
        if found["k"] >= n or found["r"] < m:
            break
        m *= 2
    return top_n_with_position(head.dropDuplicates([key]), order, n, name=name)
