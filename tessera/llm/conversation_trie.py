"""Prefix trie of conversations: which openings they share, and what sharing them would save.

A node stands for a sequence of first turns; its members are the conversations that start
with it.  Figures of whole subtrees come from an Euler tour.  Every node has an arc that
enters it and an arc that leaves it, each followed by one other arc, so that all arcs form
one list.  The list is ranked by contraction: in each pass a random quarter of the arcs is
spliced out and remembered, until one task can walk the rest; then the passes are undone in
reverse.  The sums up to a node's two arcs differ by exactly what its subtree holds.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import stored

WORD = r"[^\x20\x09-\x0D]+"
WALKED = 1 << 15  # arcs that one task walks in the end
ID_BLOCK = 4096
_PART_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def with_positions(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Number the rows of each ``key`` from 1 in ``position``, by ``order`` with nulls first.

    Rows are dealt by ranges of key and order, so that a key with very many rows spreads over
    many tasks.  ``part`` is the range that a row lies in, ``row`` its place in the order of all rows.
    """
    ranges = stored(rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
                    .withColumn("row", F.monotonically_increasing_id())
                    .withColumn("part", F.shiftright("row", _PART_BITS)), "ordered")
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranges.groupBy(key, "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
             .select(key, "part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return (ranges.join(parts, [key, "part"])
            .select(*rows.columns, "part", "row", (F.col("row") + F.col("shift")).alias("position")))


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn the 128-bit hash (x, y) of the conversation up to it, and (px, py) up to the turn before.

    A prefix's hash is the exclusive or of its turns' hashes, each salted with its position.
    """
    placed = stored(with_positions(turns, "conv_id", ["turn", "a", "b"]).select(
        "conv_id", "part", "row", "position", "words",
        F.xxhash64("position", "a").alias("a"), F.xxhash64("position", "b").alias("b")), "turns")
    within = Window.partitionBy("conv_id", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("x"), F.bit_xor("b").alias("y"))
             .select("conv_id", "part", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "xy")))
    return (placed.select("*", F.bit_xor("a").over(within).alias("x"), F.bit_xor("b").over(within).alias("y"))
            .join(parts, ["conv_id", "part"])
            .select("conv_id", "position", "words", F.col("x").bitwiseXOR(F.col("x0")).alias("x"),
                    F.col("y").bitwiseXOR(F.col("y0")).alias("y"), "a", "b")
            .select("*", F.col("x").bitwiseXOR(F.col("a")).alias("px"), F.col("y").bitwiseXOR(F.col("b")).alias("py")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids; rows come by node and in the order of their blocks."""
    last, digest, out = None, None, []

    def table(done):
        return pa.RecordBatch.from_arrays(
            [pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            ["depth", "x", "y", "ends_sha256"])

    for batch in batches:
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "x", "y", "ids"))):
            if key != last:
                if last:
                    out.append((*last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield table(out)
        out = []
    if last:
        yield table([(*last, digest.hexdigest())])


def _ends(last_turns: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node.

    Ids are first joined in blocks, so that the one task that must read a node's ids in
    order reads few rows, and holds one of them at a time.
    """
    node = ["depth", "x", "y"]
    blocks = (last_turns.groupBy(*node, F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (blocks.repartition(*node).sortWithinPartitions(*node, "block")
            .mapInArrow(_digests, "depth long, x long, y long, ends_sha256 string"))


def _siblings(nodes: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Each node's next sibling, and each parent's first child.

    Siblings are chained in blocks and the blocks with each other; neither holds more than
    about the square root of all nodes, however many children one node has.
    """
    children = (nodes.where("parent is not null")
                .select("id", "parent", F.pmod(F.xxhash64("id"), F.lit(math.isqrt(count) + 1)).alias("block")))
    heads = (children.groupBy("parent", "block").agg(F.min("id").alias("head"), F.count("*").alias("size"))
             .withColumn("next_head", F.lead("head").over(Window.partitionBy("parent").orderBy("block"))))
    after = F.lead("id").over(Window.partitionBy("parent", "block").orderBy("id"))
    chained = (children.withColumn("after", after).join(heads, ["parent", "block"])
               .select("id", F.coalesce("after", "next_head").alias("sibling")))
    first = heads.groupBy("parent").agg(F.min_by("head", "block").alias("child"), F.sum("size").alias("n_children"))
    return chained, first.withColumnRenamed("parent", "id")


def _walk(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(list(batches))
    ids = rows.column("id").to_numpy()
    place = {int(k): i for i, k in enumerate(ids)}
    after = [place.get(k, -1) for k in rows.column("next").to_pylist()]
    order, at = [], int(np.setdiff1d(np.arange(ids.size), after)[0])
    while at >= 0:
        order.append(at)
        at = after[at]
    order = np.array(order[::-1])
    sums = [np.cumsum(rows.column(c).to_numpy()[order]) for c in columns]
    yield pa.RecordBatch.from_arrays([pa.array(ids[order]), *map(pa.array, sums)], ["id", *columns])


def sums_to_end(links: DataFrame, columns: list[str], count: int, walked: int = WALKED) -> DataFrame:
    """Rank a linked list: for each element, the sums of ``columns`` from it to the end of the list.

    ``links`` holds ``count`` elements with a unique long ``id``, the ``next`` one's id (null
    at the end) and long columns to sum.  A pass splices out the elements with coin 1 that
    follow one with coin 0.  About ``walked`` elements are left to one task.
    """
    names = ", ".join(f"{c} long" for c in columns)
    removed = []
    for level in range(max(0, math.ceil(math.log(max(count, 1) / walked, 4 / 3)))):
        coin = lambda c: F.pmod(F.xxhash64(c, F.lit(level)), F.lit(2))
        before = links.where(coin("id") == 0)
        after = links.where(coin("id") == 1).select(*(F.col(c).alias(f"{c}_2") for c in links.columns))
        joined = stored(before.join(after, F.col("next") == F.col("id_2"), "full"), "spliced")
        both = F.col("id").isNotNull() & F.col("id_2").isNotNull()
        removed.append(joined.where(both).select(F.col("id_2").alias("id"), F.col("next_2").alias("next"),
                                                 *(F.col(f"{c}_2").alias(c) for c in columns)))
        links = joined.select(
            F.coalesce("id", "id_2").alias("id"), F.when(F.col("id_2").isNull(), F.col("next")).otherwise(F.col("next_2")).alias("next"),
            *((F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_2", F.lit(0))).alias(c) for c in columns))
    sums = stored(links.repartition(1).mapInArrow(lambda batches: _walk(batches, columns), f"id long, {names}"), "sums")
    for rows in reversed(removed):
        rest = sums.select(F.col("id").alias("next"), *(F.col(c).alias(f"{c}_2") for c in columns))
        sums = stored(sums.unionByName(rows.join(rest, "next", "left").select(
            "id", *((F.col(c) + F.coalesce(f"{c}_2", F.lit(0))).alias(c) for c in columns))), "sums")
    return sums


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                walked: int = WALKED) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    Turns are ordered by ``turn_col``, null first; turns that tie keep an order that depends on
    their content only.  Null roles and texts count as empty, and rows without a conversation
    are left out.  ``conversations`` may name further conversations in ``conv_col``, which
    have no turns.  No conversations give no rows.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's
    smallest member), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of the
    subtree, itself included), ``saved_tokens`` (words that need not be processed again if each
    node of the subtree is processed once for all members) and ``ends_sha256`` (digest of
    the ascending ids of the members that end here).
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text_col, role_col))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.xxhash64(F.lit(0), role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    prefixes = stored(_prefixes(rows), "prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("position", "x", "y")).alias("last"))
    if conversations is not None:
        more = conversations.select(F.col(conv_col).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        last = last.join(more, "conv_id", "full")
    zero = F.lit(0).cast("long")
    last = stored(last.select("conv_id", *(F.coalesce(f"last.{c}", zero).alias(name)
                                           for c, name in (("position", "depth"), ("x", "x"), ("y", "y")))), "ends")
    root = (last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(zero.alias("depth"), zero.alias("x"), zero.alias("y"), "conv_id", "n_convs",
                    zero.alias("words"), *(F.lit(None).cast("long").alias(c) for c in ("px", "py"))))
    shared = prefixes.groupBy(F.col("position").alias("depth"), "x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.max(c).alias(c) for c in ("words", "px", "py")))
    nodes = stored(shared.unionByName(root).withColumn("id", F.monotonically_increasing_id()), "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"),
                         F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(above, ["depth", "px", "py"], "left"), "tree")
    count = nodes.count()
    sibling, child = _siblings(nodes, count)
    nodes = stored(nodes.join(sibling, "id", "left").join(child, "id", "left").join(_ends(last), ["depth", "x", "y"], "left"),
                   "linked")

    enter, leave = (lambda c: F.col(c) * 2), (lambda c: F.col(c) * 2 + 1)

    def arc(id_: Column, after: Column, leaves: Column, saved: Column) -> Column:
        return F.struct(id_.alias("id"), after.alias("next"), leaves.cast("long").alias("leaves"), saved.alias("saved"))

    arcs = nodes.select(F.inline(F.array(
        arc(enter("id"), F.coalesce(enter("child"), leave("id")), F.col("child").isNull(), (F.col("n_convs") - 1) * F.col("words")),
        arc(leave("id"), F.coalesce(enter("sibling"), leave("parent")), F.lit(False), zero))))
    if not count:
        sums = arcs.select("id", "leaves", "saved")
    else:
        sums = sums_to_end(arcs, ["leaves", "saved"], 2 * count, walked)
    sign = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    within = (sums.groupBy(F.shiftright("id", 1).alias("id"))
              .agg(F.sum(F.col("leaves") * sign).alias("n_leaves"), F.sum(F.col("saved") * sign).alias("saved_tokens")))
    return nodes.join(within, "id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
