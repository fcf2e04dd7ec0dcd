"""The trie of conversation prefixes, built by cutting at half depth as in the van Emde Boas layout.

Cutting every conversation at half depth gives an upper trie and, below each prefix that ends at the cut, a forest of
the rest. Both are cut again in the same way until single turns are left, so all parts of one depth are handled in one
step and a conversation of n turns needs about log2(n) steps:

* going down, the prefix above a cut and the block of turns below it give the next prefix its name, a digest;
* going up, the totals of each lower forest are grafted onto the node that it hangs from and that node's ancestors
  within the upper trie; nodes further up get them from the next, larger cut.

Rows are single turns, so that neither a long conversation nor a common prefix has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockade.functions.scan import running_sum_by_key
from stockade.llm.jobs import stored

IDS_IN_ROW = 1 << 15


def digest(*parts: Column) -> Column:
    """A 16-byte name for binary parts of fixed length."""
    return F.unhex(F.md5(F.concat(*parts)))


def named_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, at, name, bytes): turns from 0 in order, a digest of role and text, and the text's size."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", digest(F.md5(role).cast("binary"), text.cast("binary")).alias("name"), F.octet_length(text).cast("long").alias("bytes"), F.lit(1).alias("one"))
    return stored(running_sum_by_key(rows, "conv_id", ["turn", "name"], "one", "at", inclusive=False).select("conv_id", F.col("at").cast("long").alias("at"), "name", "bytes"))


def named_prefixes(conversations: DataFrame, turns: DataFrame, levels: int) -> DataFrame:
    """(conv_id, at, name, bytes) of every prefix: its number of turns, a name equal for equal prefixes, its last text's size."""
    blocks = [turns]
    for _ in range(1, levels):
        pair = blocks[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at"))
        both = pair.agg(digest(F.min_by("name", "at"), F.max_by("name", "at")).alias("name"), F.max_by("bytes", "at").alias("bytes"), F.count("*").alias("n"))
        blocks.append(stored(both.filter("n = 2").drop("n")))
    prefixes = conversations.select("conv_id", F.lit(0).cast("long").alias("at"), F.lit(bytes(16)).alias("name"), F.lit(0).cast("long").alias("bytes"))
    for level in reversed(range(levels)):
        below = blocks[level].select("conv_id", F.shiftleft("at", level).alias("at"), F.col("name").alias("block"), F.col("bytes").alias("last"))
        longer = F.struct((F.col("at") + (1 << level)).alias("at"), digest(F.col("name"), F.col("block")).alias("name"), F.col("last").alias("bytes"))
        cut = F.when(F.col("block").isNull(), F.array(F.struct("at", "name", "bytes"))).otherwise(F.array(F.struct("at", "name", "bytes"), longer))
        prefixes = prefixes.join(below, ["conv_id", "at"], "left").select("conv_id", F.inline(cut))
    return stored(prefixes)


def id_digests(members: DataFrame) -> DataFrame:
    """(name, ends_sha256) of the comma-joined, ascending conv_ids of each name, read in pieces of bounded size."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ids = None, []
        row = lambda: pa.RecordBatch.from_pydict({"name": pa.array([name], pa.binary()), "first": pa.array([ids[0]], pa.int64()), "ids": [",".join(map(str, ids))]})
        done: list[pa.RecordBatch] = []
        for batch in batches:
            for own, conversation in zip(batch["name"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if ids and (own != name or len(ids) == IDS_IN_ROW):
                    done.append(row())
                    ids = []
                name = own
                ids.append(conversation)
            yield from done
            done = []
        if ids:
            yield row()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, total = None, None
        for batch in batches:
            names, digests = [], []
            for own, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == name:
                    total.update(b",")
                else:
                    if total:
                        names.append(name)
                        digests.append(total.hexdigest())
                    name, total = own, hashlib.sha256()
                total.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["name", "ends_sha256"])
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([total.hexdigest()])], ["name", "ends_sha256"])

    pieces = members.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id").mapInArrow(joined, "name binary, first long, ids string")
    return pieces.repartition("name").sortWithinPartitions("name", "first").mapInArrow(hashed, "name binary, ends_sha256 string")


def subtree_totals(nodes: DataFrame, prefixes: DataFrame, cuts: int) -> DataFrame:
    """(name, n_leaves, saved_tokens) of all nodes, from each node's own values; `cuts` halvings lead to single turns."""
    sums = F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    own = nodes.filter("depth > 0").select("name", "parent", "conv_id", "depth", "n_leaves", "saved_tokens")
    totals = own
    for level in range(cuts):
        tops = totals.filter((F.col("depth") - 1).bitwiseAND(F.lit((2 << level) - 1)) == 1 << level)
        grafts = tops.groupBy("parent").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("below"), *sums).drop("parent")
        above = prefixes.select("conv_id", "name", "parent", F.col("at").alias("depth"), F.shiftright(F.col("at") - 1, level).alias("block"))
        added = (grafts.withColumn("block", F.shiftright(F.col("below") - 2, level)).join(above, ["conv_id", "block"])
                 .groupBy("name", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums))
        totals = totals.unionByName(stored(added))
    whole = stored(totals.groupBy("name", "depth").agg(*sums))
    root = (whole.filter("depth = 1").select("n_leaves", "saved_tokens").union(nodes.filter("depth = 0").select("n_leaves", "saved_tokens"))
            .agg(*sums).join(nodes.filter("depth = 0").select("name")))
    return whole.drop("depth").unionByName(root)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations' turns, the empty one (depth 0) included.

    `turns` has conv_id, turn, role and text; `conversations` has the conv_id of each conversation once, also of those
    without turns. Turns follow each other by `turn`, null first, and equal ones by a digest of their content; a null
    role or text counts as empty. Turns without conv_id or of unlisted conversations are ignored, as are other columns.
    Without conversations there are no rows.

    Result: conv_id (smallest member), depth, parent_conv_id (the parent's conv_id, null for the root), n_convs,
    n_children, n_leaves (childless nodes of the subtree), saved_tokens (summed over the subtree, the bytes of a node's
    last text for each member but one) and ends_sha256 (of the comma-joined conv_ids that end here).
    """
    rows = named_turns(turns)
    most_turns = rows.agg(F.max("at") + 1).first()[0] or 1
    prefixes = named_prefixes(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), rows, most_turns.bit_length())
    longer = prefixes.select("conv_id", (F.col("at") - 1).alias("at"), F.struct("at", "name", "bytes").alias("next"))
    linked = stored(prefixes.join(longer, ["conv_id", "at"], "left").select("conv_id", "at", "name", "next"))
    root = prefixes.filter("at = 0").select("conv_id", F.lit(0).cast("long").alias("at"), "name", "bytes", F.lit(None).cast("binary").alias("parent"))
    members = linked.filter("next is not null").select("conv_id", "next.*", F.col("name").alias("parent")).select(*root.columns)
    found = stored(members.union(root).groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.first("at").alias("depth"), F.first("parent").alias("parent"),
                                                           F.first("bytes").alias("bytes"), F.count("*").alias("n_convs")))
    children = found.filter("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = stored(found.join(children, "name", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.col("n_children").isNull().cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}))
    totals = subtree_totals(nodes, members, (most_turns - 1).bit_length())
    ends = id_digests(linked.filter("next is null").select("name", "conv_id"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(totals, "name").join(ends, "name", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
