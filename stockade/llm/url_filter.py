"""URL allow and block lists held as cascades of Bloom filters.

The first filter of a cascade holds the listed keys. Some other keys of the corpus pass it by chance; the second filter
holds those, the third the listed keys that pass the second, and so on until nothing passes by chance. Over the keys
the cascade was built for, the first level that lacks a key tells exactly whether it is listed, so a page is judged by
bit tests alone, without a join against the lists.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.llm.jobs import read, stored

#: host and path of each rule
BLOCK_RULES = [("net", "/"), ("example.com", "/de/")]
ALLOW_RULES = [("example.net", "/en/"), ("org", "/fr/")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for a null URL or one without `://`."""
    mark = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def candidate_keys(host: Column, path: Column, labels: list[int], lengths: list[int]) -> list[Column]:
    """Every rule key that could fit a page: host endings of the given label counts with path starts of the given lengths.

    There is one column for each pair; it is null when the path is too short.
    """
    return [F.when(F.length(path) >= n, F.concat(F.substring_index(host, ".", -k), F.substring(path, 1, n))) for k in labels for n in lengths]


class Level:
    """One Bloom filter: a one-row table with its 64-bit words, which `bound` makes a column by a scalar subquery."""

    def __init__(self, keys: DataFrame, count: int, error: float, seed: int, name: str):
        self.name = f"__{name}{seed}"
        self.hashes = max(1, round(-math.log2(error)))
        self.words = max(1, math.ceil(count * self.hashes / math.log(2) / 64))
        self.seed = seed
        bits = keys.select(F.explode(F.array(*self._bits(F.col("key")))).alias("bit"))
        words = bits.groupBy((F.col("bit") / 64).cast("int").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
        every = keys.sparkSession.range(self.words).select(F.col("id").cast("int").alias("word")).join(words, "word", "left")
        packed = F.transform(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))), lambda w: w["bits"])
        self.table = stored(every.agg(packed.alias("words")))

    def _bits(self, key: Column) -> list[Column]:
        size = F.lit(self.words * 64)
        return [F.pmod(F.xxhash64(key, F.lit(self.seed * 100 + i)), size) for i in range(self.hashes)]

    def bound(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.name, self.table.scalar())

    def has(self, key: Column) -> Column:
        tests = [F.getbit(F.get(self.name, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1 for bit in self._bits(key)]
        return reduce(lambda a, b: a & b, tests)


class Cascade:
    """Exact membership of `universe` keys in `listed`, both tables of one string column `key`."""

    def __init__(self, name: str, listed: DataFrame, universe: DataFrame):
        inside, outside = stored(listed.distinct()), stored(universe.distinct().join(listed, "key", "left_anti"))
        n, others = inside.count(), outside.count()
        self.levels: list[Level] = []
        error = min(0.5, max(1e-6, n / max(1, others)))
        while n:
            level = Level(inside, n, error, len(self.levels), name)
            self.levels.append(level)
            inside, outside = stored(level.bound(outside).filter(level.has(F.col("key"))).select("key")), inside
            n, error = inside.count(), 0.5

    def bound(self, df: DataFrame) -> DataFrame:
        """A table with the filters as columns, which `has` reads."""
        return reduce(lambda rows, level: level.bound(rows), self.levels, df)

    def has(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the number of levels it passes in a row is odd."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(~self.levels[i].has(key), F.lit(i % 2 == 1)).otherwise(answer)
        return answer


def judge_urls(pages: DataFrame, block: DataFrame, allow: DataFrame, default: str = "allow") -> DataFrame:
    """Judge each page by the longest rule that fits it: page_id, host, path, rule, verdict.

    `block` and `allow` are tables (host, path). A rule fits its host and all subdomains when the page's path starts
    with the rule's. Between rules of one length, block wins, then the later one in text order. A page that no rule
    fits, also one with a null or odd URL, gets a null rule and the default verdict. Rules with a null part fit
    nothing. Repeated pages are judged alike; columns other than page_id and url are not read.
    """
    def keys(rules: DataFrame) -> DataFrame:
        return rules.dropna(subset=["host", "path"]).select(F.concat(F.translate("host", UPPER, LOWER), "path").alias("key"))

    shape = (block.select("host", "path").union(allow.select("host", "path")).dropna()
             .agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")).first())
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not shape["labels"]:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    fitting = candidate_keys(F.col("host"), F.col("path"), sorted(shape["labels"]), sorted(shape["lengths"]))
    universe = stored(parts.select(F.explode(F.array_compact(F.array(*fitting))).alias("key")).distinct())
    blocked, allowed = Cascade("block", keys(block), universe), Cascade("allow", keys(allow), universe)
    found = [F.when(blocked.has(k), F.struct(F.length(k).alias("n"), F.lit(1).alias("block"), k.alias("rule")))
             .when(allowed.has(k), F.struct(F.length(k).alias("n"), F.lit(0).alias("block"), k.alias("rule"))) for k in fitting]
    best = F.array_max(F.array(*found))
    return (allowed.bound(blocked.bound(parts)).withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.when(F.col("best.block") == 1, "block").when(F.col("best.block") == 0, "allow").otherwise(default).alias("verdict")))


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the built-in rules."""
    block, allow = (spark.range(1).select(F.inline(F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path")) for h, p in rules))))
                    for rules in (BLOCK_RULES, ALLOW_RULES))
    return judge_urls(read(spark, tables_dir, "pages"), block, allow)
