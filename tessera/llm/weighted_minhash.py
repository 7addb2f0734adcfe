"""Near-duplicate documents by weighted MinHash signatures made of darts.

A document is a bag of word shingles, each weighted by how often it occurs.
Every shingle owns a plane of weight by rank on which darts fall at random but
reproducible places; a document sees the darts that fall below its weight.
Each dart belongs to one coordinate of the signature, and the earliest dart of
each coordinate is kept.  Two documents agree in a coordinate with probability
equal to their weighted Jaccard similarity, at a cost of one hash per shingle
plus about ``k·ln k`` darts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bucket_links import among, similar_groups
from tessera.llm.components import ensure_checkpoint_dir
from tessera.llm.text import grams, mix, sequence_hash, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 20
ROWS = 5

_NEXT = np.uint64(0x9E3779B97F4A7C15)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Values in (0, 1] from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0 ** -53


def _darts(items, weights, limit, size):
    """Ranks, coordinates and identities of all darts below ``limit`` inside the items' regions.

    The plane is cut into strips of weight, each twice as high as all before it.  In a strip
    the darts of an item have exponential gaps in rank; a few more than expected are thrown
    at a time.
    """
    found = []
    low, high, strip = 0.0, 1.0, 0
    while (inside := weights > low).any():
        base, weight = mix(items[inside] ^ mix(np.uint64([strip + 1]))[0]), weights[inside]
        rate = high - low
        some = int(limit * rate + 2 * math.sqrt(limit * rate)) + 1
        rank, thrown = np.zeros(base.size), 0
        while base.size:
            number = np.arange(thrown + 1, thrown + some + 1, dtype=np.uint64) * _NEXT
            state = mix(base[:, None] + number)
            ranks = rank[:, None] - np.cumsum(np.log(_uniform(state)), axis=1) / rate
            row, column = np.nonzero(ranks < limit)
            dart = state[row, column]
            place = mix(dart + _NEXT)
            hit = low + rate * _uniform(place) <= weight[row]
            found.append((ranks[row, column][hit], mix(place[hit]) % np.uint64(size), dart[hit]))
            more = ranks[:, -1] < limit
            base, weight, rank, thrown = base[more], weight[more], ranks[more, -1], thrown + some
        low, high, strip = high, high * 2, strip + 1
    return [np.concatenate(x) for x in zip(*found)]


def signature(items: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``size`` dart identities for a bag of distinct hashed items with positive weights."""
    limit = (size * math.log(size) + 2 * size) / float(weights.sum())
    while True:
        rank, place, dart = _darts(items, weights, limit, size)
        order = np.argsort(-rank, kind="stable")
        out, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
        at = place[order].astype(np.int64)
        out[at] = dart[order]  # the earliest dart is written last
        filled[at] = True
        if filled.all():
            return out
        limit *= 2


def _bands(signed: np.ndarray, bands: int, rows: int) -> np.ndarray:
    table = signed.reshape(bands, rows)
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(rows):
        out = mix(out * _NEXT + table[:, i])
    return out.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], shingle: int, bands: int, rows: int):
    for batch in batches:
        keys, lists = [], []
        for text in batch.column(1):
            words = word_hashes(text.as_py())
            if not words.size:
                keys.append(None)
                lists.append(None)
                continue
            keys.append(sequence_hash(words))
            items, counts = np.unique(grams(words, shingle), return_counts=True)
            lists.append(_bands(signature(items, counts.astype(float), bands * rows), bands, rows))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.int64()), pa.array(lists, pa.list_(pa.int64()))],
            ["id", "words", "bands"])


def numbered_shingles(text: str, shingle: int) -> np.ndarray:
    """Distinct hashes of the word shingles and their repeats, so that sets of them compare like bags."""
    items = np.sort(grams(word_hashes(text), shingle))
    start = np.flatnonzero(np.concatenate(([True], items[1:] != items[:-1]))) if items.size else items.astype(int)
    repeat = np.arange(items.size) - np.repeat(start, np.diff(np.append(start, items.size)))
    return np.unique(mix(items + repeat.astype(np.uint64) * _NEXT))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD, shingle: int = SHINGLE_WORDS,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose word shingles are at least ``threshold`` similar.

    Returns one row for every distinct id: ``id``, ``group_id`` (the smallest id
    reachable over verified links), ``group_size`` and ``kept`` (true for one row
    of each group, the one whose id is ``group_id``).  Similarity is the weighted
    Jaccard similarity of runs of ``shingle`` words; a text with fewer words is one
    run.  Texts with the same words are one class from the start and are signed
    once.  Null texts and texts without words link with nothing and stay.  An id
    that comes twice counts once, with one of its texts; rows without an id are
    left out.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = texts.mapInArrow(lambda batches: _sign(batches, shingle, bands, rows),
                              "id long, words long, bands array<long>").checkpoint()
    classes = signed.where("words is not null").groupBy("words").agg(F.min("id").alias("class_id"))
    single = signed.join(classes.select(F.col("class_id").alias("id"), "words"), ["id", "words"], "left_semi")

    def texts_of(ids: DataFrame) -> DataFrame:
        # only texts that share a bucket leave their tasks
        seen, shared = among(ids, "id")
        return texts.where("text is not null").join(F.broadcast(seen), shared, "left_semi")

    def runs(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        bags = [numbered_shingles(text, shingle) for text in found]
        return np.concatenate(bags), np.array([bag.size for bag in bags])

    merged = similar_groups(single, texts_of, runs, threshold)
    member = (signed.join(classes, "words", "left")
              .groupBy("id").agg(F.min(F.coalesce("class_id", "id")).alias("class_id"))
              .join(merged.select(F.col("id").alias("class_id"), "component"), "class_id", "left")
              .select("id", F.coalesce("component", "class_id").alias("group_id")))
    sizes = member.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (member.join(sizes, "group_id")
            .select("id", "group_id", "group_size", (F.col("id") == F.col("group_id")).alias("kept")))
