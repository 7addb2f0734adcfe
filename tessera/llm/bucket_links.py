"""Groups of similar texts among those that meet in a bucket.

Every pair of a bucket counts, but few pairs have to leave a task.  Each member is first
compared with two hubs of its bucket, which joins families of edited copies at a cost that
grows with their size only.  Members that are still in different groups are then compared
with each other, in blocks inside the tasks, and only links that connect something leave.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import arrowio
from tessera.llm.components import connected_components, stored
from tessera.llm.vector_dedup import _spanning

BLOCK = 512
BLOCK_CHARACTERS = 8 << 20
_COLUMNS = 4096
# Buckets are dealt to this many parts by their lowest bits; a part tells them apart by 32 more bits.
_PART_BITS = 10
# Memberships that a task packs at a time.
_PACKED = 1 << 21
# Characters of texts compared at a time, so that their runs stay in the processor's cache; each text
# counts as this many more, which keeps their number below 2^12.
_COMPARED = 1 << 17
_PER_TEXT = 64
# A text's number within a comparison takes the upper bits of a run's hash.
_RUN_BITS = np.uint64(52)
# Blocks of up to this many members are compared pair by pair, many blocks at a time.
_SMALL = 8
# Longs of 64 bits in a short text's sketch.
_SKETCH = 8

Runs = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def _pack(batches: Iterator[pa.RecordBatch]):
    """The members of all buckets, as one row of packed arrays per part of the buckets."""
    def packed():
        bucket, ids = np.concatenate(buckets), np.concatenate(members)
        part = (bucket & ((1 << _PART_BITS) - 1)).astype(np.int16)
        order = np.argsort(part, kind="stable")
        found, start = np.unique(part[order], return_index=True)
        code = (bucket >> _PART_BITS).astype(np.uint32)[order]
        return pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), *(arrowio.binary_array([piece.view(np.uint8) for piece in np.split(x, start[1:])])
                                            for x in (code, ids[order]))], ["part", "buckets", "ids"])

    buckets, members, size = [], [], 0
    for batch in batches:
        held = batch.column(1)
        buckets.append(held.flatten().to_numpy())
        members.append(np.repeat(batch.column(0).to_numpy(), held.value_lengths().fill_null(0).to_numpy()))
        size += buckets[-1].size
        if size >= _PACKED:
            yield packed()
            buckets, members, size = [], [], 0
    if size:
        yield packed()


def _crowded(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of those buckets of one part that hold different ones."""
    pieces = [(b.view(np.uint32), i.view(np.int64)) for batch in batches
              for b, i in zip(arrowio.binary_views(batch.column("buckets")), arrowio.binary_views(batch.column("ids")))]
    bucket, ids = (np.concatenate(x) for x in zip(*pieces))

    def crowded(bucket):
        shared = np.zeros(bucket.size, bool)
        same = bucket[1:] == bucket[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        return shared

    order = np.argsort(bucket)
    order = order[crowded(bucket[order])]
    order = order[np.lexsort((ids[order], bucket[order]))]
    bucket, ids = bucket[order], ids[order]
    new = np.ones(ids.size, bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (ids[1:] != ids[:-1])
    bucket, ids = bucket[new], ids[new]
    kept = crowded(bucket)
    yield pa.RecordBatch.from_arrays([pa.array(bucket[kept].astype(np.int64) << _PART_BITS | key[0].as_py()),
                                      pa.array(ids[kept])], ["bucket", "id"])


def bucket_hubs(signed: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one, each with the two hubs of its bucket.

    ``signed`` has the columns ``id``, a long, and ``bands``, an array of the buckets that
    the id is in; rows may repeat.  The hub ``centre`` is the member that shares most buckets
    with others, which in a family of edited copies is the text they come from; ``first`` is
    the smallest id.  Buckets are told apart by 42 bits: two that fall together cost a
    comparison and link nothing that is not similar.
    """
    # most buckets hold one member: they travel once, packed, and only the others become rows
    members = stored(signed.select("id", "bands").mapInArrow(_pack, "part int, buckets binary, ids binary")
                     .groupBy("part").applyInArrow(_crowded, "bucket long, id long"), "members")
    shared = members.join(members.groupBy("bucket").agg(F.count("*").alias("n")), "bucket")
    fame = shared.groupBy("id").agg(F.sum("n").alias("fame"))
    known = shared.join(fame, "id").select("bucket", "id", "fame")
    hubs = known.groupBy("bucket").agg(F.max("fame").alias("fame"), F.min("id").alias("first"))
    most = (known.join(hubs.select("bucket", "fame"), ["bucket", "fame"])
            .groupBy("bucket").agg(F.min("id").alias("centre")))
    return stored(members.join(hubs.select("bucket", "first").join(most, "bucket"), "bucket"), "hubs")


def among(ids: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """A row ``seen`` of bits for all of the column ``id``, and whether the column ``key`` may be one of them.

    There are 8 to 16 bits an id, up to 32 MB in all; beyond that more other ids pass.
    """
    words = 1 << min(max(ids.count() // 8, 1).bit_length(), 22)

    def place(name: str) -> tuple[Column, Column]:
        code = F.xxhash64(name)
        return code.bitwiseAND(words - 1).cast("int"), F.shiftrightunsigned(code, 58).cast("int")

    word, bit = place("id")
    found = (ids.groupBy(word.alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).toArrow())
    seen = np.zeros(words, np.int64)
    seen[found["word"].to_numpy()] = found["bits"].to_numpy()
    row = pa.table({"seen": pa.ListArray.from_arrays(pa.array([0, words], pa.int32()), pa.array(seen))})
    word, bit = place(key)
    return ids.sparkSession.createDataFrame(row), F.getbit(F.get("seen", word), bit) == 1


def _narrowed(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the column ``id`` of ``ids``, chosen where they are read; others may be among them."""
    seen, shared = among(ids.select("id").distinct(), "id")
    return texts.join(F.broadcast(seen), shared, "left_semi")


def _cuts(weight: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of items whose weights sum to about ``_COMPARED``, or of one heavier item."""
    edge = np.flatnonzero(np.diff(np.cumsum(weight) // _COMPARED)) + 1
    return list(zip([0, *edge.tolist()], [*edge.tolist(), len(weight)])) if len(weight) else []


def _bags(texts: list[str], runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of up to 2^12 texts, text after text and in order, and how many each has."""
    found, count = runs(texts)
    key = np.repeat(np.arange(count.size, dtype=np.uint64) << _RUN_BITS, count) | found >> (np.uint64(64) - _RUN_BITS)
    key.sort()
    key = key[np.diff(key, prepend=~key[:1]) != 0]
    size = np.bincount((key >> _RUN_BITS).view(np.int64), minlength=count.size)
    return key & ((np.uint64(1) << _RUN_BITS) - np.uint64(1)), size


def _similar(bags: np.ndarray, size: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the texts ``left[i]`` and ``right[i]`` are similar enough, for each i."""
    start = np.cumsum(size) - size
    similar = np.zeros(left.size, bool)
    least, most = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
    # the smaller bag bounds what both share
    open_ = np.flatnonzero((least > 0) & (least >= threshold * most))
    for low, high in _cuts((size[left] + size[right])[open_] + 2 * _PER_TEXT):
        pair = open_[low:high]
        keys = []
        for text in (left[pair], right[pair]):
            n = size[text]
            at = np.arange(n.sum()) + np.repeat(start[text] - np.cumsum(n) + n, n)
            keys.append(np.repeat(np.arange(pair.size, dtype=np.uint64) << _RUN_BITS, n) | bags[at])
        key = np.sort(np.concatenate(keys))
        twice = key[1:][key[1:] == key[:-1]] >> _RUN_BITS
        both = np.bincount(twice.view(np.int64), minlength=pair.size)
        similar[pair] = (both > 0) & (both >= threshold * (size[left[pair]] + size[right[pair]] - both))
    return similar


def _sketch(batches: Iterator[pa.RecordBatch], runs: Runs):
    """How many runs each text has, and a bit for each value of some of their hashes' bits."""
    names = ["id", "size", *(f"s{i}" for i in range(_SKETCH))]
    for batch in batches:
        length = pc.utf8_length(batch.column(1)).to_numpy(zero_copy_only=False)
        for low, high in _cuts(length.astype(np.int64) + _PER_TEXT):
            ids, texts = batch.slice(low, high - low).columns
            found, size = runs(texts.to_pylist())
            # only bits that comparisons look at
            bit = (found >> (np.uint64(64) - _RUN_BITS) & np.uint64(64 * _SKETCH - 1)).view(np.int64)
            bits = np.zeros(size.size * 64 * _SKETCH, bool)
            bits[np.repeat(np.arange(size.size) * 64 * _SKETCH, size) + bit] = True
            words = np.packbits(bits).view(np.int64).reshape(-1, _SKETCH)
            yield pa.RecordBatch.from_arrays([ids, pa.array(size), *(pa.array(word) for word in words.T.copy())], names)


def _may_link(pairs: DataFrame, texts: DataFrame, runs: Runs, threshold: float) -> DataFrame:
    """Those pairs of ``a`` and ``b`` that their sketches do not rule out; no similar pair is lost.

    Bits in which two sketches differ stand for at least as many runs that only one text has.
    Runs that a text repeats count each time, which only lets more pairs pass.
    """
    names = ["size", *(f"s{i}" for i in range(_SKETCH))]
    sketches = stored(texts.select("id", "text").mapInArrow(
        lambda batches: _sketch(batches, runs), ", ".join(f"{name} long" for name in ["id", *names])), "sketches")

    def side(end: str) -> DataFrame:
        return sketches.select(F.col("id").alias(end), *(F.col(name).alias(f"{end}_{name}") for name in names))

    apart = sum((F.bit_count(F.col(f"a_{name}").bitwiseXOR(F.col(f"b_{name}"))) for name in names[1:]), F.lit(0))
    most = (F.col("a_size") + F.col("b_size")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return stored(pairs.join(side("b"), "b").join(side("a"), "a").where(apart <= most).select("a", "b"), "pairs")


def _verify(batches: Iterator[pa.RecordBatch], runs: Runs, threshold: float):
    """Those pairs of ``a`` and ``b`` whose texts ``left`` and ``right`` are similar."""
    for batch in batches:
        length = pc.add(pc.utf8_length(batch.column(2)), pc.utf8_length(batch.column(3))).to_numpy(zero_copy_only=False)
        for low, high in _cuts(length.astype(np.int64) + 2 * _PER_TEXT):
            a, b, left, right = batch.slice(low, high - low).columns
            # a hub's text comes with each of its pairs
            _, first, hub = np.unique(a.to_numpy(), return_index=True, return_inverse=True)
            bags, size = _bags(left.take(pa.array(first)).to_pylist() + right.to_pylist(), runs)
            keep = _similar(bags, size, hub, first.size + np.arange(hub.size), threshold)
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep))


def _shared_runs(bags: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many runs each bag of ``left`` shares with each of ``right``."""
    owner = np.repeat(np.arange(len(bags)), [bag.size for bag in bags])
    _, run, count = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    kept = count > 1
    column = (np.cumsum(kept) - 1)[run]
    owner, column = owner[kept[run]], column[kept[run]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((left.size, right.size))
    for low in range(0, int(kept.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, (low, low + _COLUMNS)))
        held = np.zeros((len(bags), min(_COLUMNS, int(kept.sum()) - low)), np.float32)
        held[owner[part], column[part] - low] = 1
        both += held[left] @ held[right].T
    return both


def _meet(members: list[tuple], bags: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that connect different groups within one block, or between the two blocks that meet."""
    ids, groups, parts = (np.array(x) for x in list(zip(*members))[:3])
    left, right = np.flatnonzero(parts == parts.min()), np.flatnonzero(parts == parts.max())
    size = np.array([bag.size for bag in bags])
    both = _shared_runs(bags, left, right)
    close = (both > 0) & (both >= threshold * (size[left][:, None] + size[right] - both))
    close &= groups[left][:, None] != groups[right]
    return [(int(ids[left[i]]), int(ids[right[j]])) for i, j in _spanning(close)]


def _meet_small(blocks: list[list[tuple]], runs: Runs, threshold: float) -> list[tuple[int, int]]:
    """All links between different groups within each of many small blocks."""
    members = [member for block in blocks for member in block]
    pairs, at = [], 0
    for block in blocks:
        across = len({part for *_, part, _ in block}) > 1
        pairs += [(at + i, at + j) for j, (_, other, second, _) in enumerate(block)
                  for i, (_, group, first, _) in enumerate(block[:j])
                  if group != other and (first != second or not across)]
        at += len(block)
    if not pairs:
        return []
    left, right = np.array(pairs).T
    close = _similar(*_bags([text for *_, text in members], runs), left, right, threshold)
    return [(members[i][0], members[j][0]) for i, j in zip(left[close].tolist(), right[close].tolist())]


def _table(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _meet_all(batches: Iterator[pa.RecordBatch], runs: Runs, threshold: float):
    """Links of each run of rows with the same ``bucket``, ``low`` and ``high``."""
    last, members, links, small, size = None, [], [], [], 0

    def close():
        nonlocal links, small, size
        if len(members) > _SMALL:
            bags = []
            for low, high in _cuts(np.array([len(text) + _PER_TEXT for *_, text in members])):
                found, n = _bags([text for *_, text in members[low:high]], runs)
                bags += np.split(found, np.cumsum(n)[:-1])
            links += _meet(members, bags, threshold)
        elif len(members) > 1:
            small.append(members)
            size += sum(len(text) + _PER_TEXT for *_, text in members)
        if size >= _COMPARED:
            links += _meet_small(small, runs, threshold)
            small, size = [], 0

    for batch in batches:
        for *key, id_, group, part, text in zip(*(column.to_pylist() for column in batch.columns)):
            if key != last:
                close()
                last, members = key, []
            members.append((id_, group, part, text))
        yield _table(links)
        links = []
    close()
    yield _table(links + _meet_small(small, runs, threshold))


def _apart(hubs: DataFrame, merged: DataFrame) -> DataFrame:
    """Members that are no hubs, in buckets where such members are in different groups.

    Buckets with the same such members are one.
    """
    others = (hubs.where("id <> first and id <> centre").select("bucket", "id")
              .join(merged.withColumnRenamed("component", "group"), "id", "left")
              .select("bucket", "id", F.coalesce("group", "id").alias("group")))
    mixed = (others.groupBy("bucket")
             .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"),
                  F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
             .where("low < high").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket"))
    return stored(others.join(mixed.hint("shuffle_hash"), "bucket", "left_semi"), "apart")


def similar_groups(signed: DataFrame, texts_of: Callable[[DataFrame], DataFrame], runs: Runs,
                   threshold: float, short: bool = False) -> DataFrame:
    """Connected components over all links between members of the same bucket.

    ``signed`` has the columns ``id``, a long, and ``bands``, an array of the buckets that the
    id is in.  ``texts_of`` gets a table of distinct ids and returns their ``id`` and ``text``,
    once each; other texts may be among them.  ``runs`` turns texts into hashes, text after text,
    and their number in each; texts link if the Jaccard similarity of their distinct hashes is at
    least ``threshold``.  With ``short`` texts, of up to some hundred runs, sketches rule out most
    pairs before any text moves.  Returns ``id`` and ``component`` for every text with a link.
    """
    hubs = bucket_hubs(signed)
    pairs = (hubs.select(F.explode(F.array_distinct(F.array("first", "centre"))).alias("a"), F.col("id").alias("b"))
             .where("a <> b").distinct())
    texts = stored(texts_of(hubs.select("id").distinct()), "texts")
    compared = texts
    if short:
        pairs = _may_link(pairs, texts, runs, threshold)
        compared = _narrowed(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    links = (pairs.join(compared.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
             .join(compared.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
             .select("a", "b", "left", "right")
             .mapInArrow(lambda batches: _verify(batches, runs, threshold), "a long, b long"))
    merged = connected_components(links)
    apart = _apart(hubs, merged)
    if apart.isEmpty():
        return merged
    blocks = (apart.join(texts.select("id", F.length("text").alias("length")), "id").groupBy("bucket")
              .agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("length") / BLOCK_CHARACTERS)).cast("int").alias("blocks")))
    key = ["bucket", "low", "high"]
    met = (apart.join(blocks, "bucket")
           .withColumn("part", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                   "id", "group", "part")
           .join(_narrowed(texts, apart), "id").select(*key, "id", "group", "part", "text")
           .repartition(*key).sortWithinPartitions(*key)
           .mapInArrow(lambda batches: _meet_all(batches, runs, threshold), "a long, b long"))
    return connected_components(merged.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(met))
