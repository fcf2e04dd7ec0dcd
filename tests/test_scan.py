"""Keyed scans against a plain sequential computation, with one very hot key."""

import random

from stockade.functions.scan import in_ranges, previous_value_by_key, running_min, running_sum_by_key


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 40)
        value = None if rng.random() < 0.2 else rng.randint(-5, 50)
        rows.append((key, i * 7 + 3, value))
    rows.append((None, 5, 4))
    rows.append((None, 6, None))
    return rows


def _expected(rows):
    sums, prev = {}, {}
    acc, last = {}, {}
    for key, seq, value in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        acc[key] = acc.get(key, 0) + (value or 0)
        sums[(key, seq)] = acc[key]
        prev[(key, seq)] = last.get(key)
        if value is not None:
            last[key] = value
    return sums, prev


def test_running_sum_and_previous_value(spark):
    # Keep all range partitions so the hot key really spans several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, seq long, v int").repartition(13)
    sums, prev = _expected(rows)
    got = running_sum_by_key(df, "k", ["seq"], "v", "s").collect()
    assert {(r.k, r.seq): r.s for r in got} == sums
    got = previous_value_by_key(df, "k", ["seq"], "v", "p").collect()
    assert {(r.k, r.seq): r.p for r in got} == prev
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_null_key_and_running_min_over_many_ranges(spark):
    """Rows without a key are one group, also where they fill several ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(None if i % 4 else 1, i, None if i % 3 == 0 else 5000 - i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, seq long, v int").repartition(13)
    sums, least, want_sum, want_min = {}, {}, {}, {}
    for key, seq, value in rows:
        sums[key] = want_sum[seq] = sums.get(key, 0) + (value or 0)
        least[key] = want_min[seq] = min((v for v in (least.get(key), value) if v is not None), default=None)
    assert {r.seq: r.s for r in running_sum_by_key(df, "k", ["seq"], "v", "s").collect()} == want_sum
    assert {r.seq: r.m for r in running_min(in_ranges(df, "k", ["seq"]), "k", ["seq"], "v", "m").collect()} == want_min
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
