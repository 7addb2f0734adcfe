"""Passages that repeat across documents, found with a sparse suffix array.

Only suffixes that start at a minimiser are retained: a run of ``ANCHOR`` words whose hash is
the smallest in some window of ``min_words`` words.  Equal windows have equal minimisers, so
two copies of a passage retain suffixes at the same places in it.  Spark sorts the retained
suffixes; neighbours then share their longest common text to the right, which is extended to
the left.  Suffixes whose minimiser stands in one document only never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import ensure_checkpoint_dir
from tessera.llm.text import BASE, grams, mix, word_hashes

MIN_WORDS = 50
ANCHOR = 8
CROWD = 50_000
_ROWS = 1 << 14
_NO_ID = np.iinfo(np.int64).max
_FOUND = "id long, start int, end int, other_id long, window long"


def _sliding(values: np.ndarray, window: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``window`` values."""
    width = 1
    while width < window:  # runs double until they are wide enough
        step = min(width, window - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def minimisers(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where minimisers start, the hash of the run at each, and the smallest hash of each window."""
    if words.size < min_words:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    runs, window = grams(words, ANCHOR), min_words - ANCHOR + 1
    least = _sliding(runs, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), window, np.maximum) == runs)
    return at, runs[at].view(np.int64), least.view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch], min_words: int):
    """Each text's minimisers with the number of places where they stand."""
    for batch in batches:
        found = [np.unique(minimisers(word_hashes(text.as_py()), min_words)[1], return_counts=True)
                 for text in batch.column(1)]
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [x.size for x, _ in found])))
        anchor, n = (np.concatenate([np.empty(0, np.int64), *(x[i] for x in found)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([ids, pa.array(anchor), pa.array(n)], ["id", "anchor", "n"])


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def _suffixes(batches: Iterator[pa.RecordBatch], min_words: int):
    """Suffixes at shared minimisers: 32-bit hashes of the words to the right, and to the left going outwards.

    Windows of crowded minimisers leave as one hash each instead, dealt evenly by ``slot``.
    """
    reach = min_words - ANCHOR
    for batch in batches:
        for id_, text, shared, crowded in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
            words = word_hashes(text.as_py())
            at, anchor, least = minimisers(words, min_words)
            crowded = crowded.values.to_numpy()
            kept = np.isin(anchor, shared.values.to_numpy()) & ~np.isin(anchor, crowded)
            at, anchor = at[kept], anchor[kept]
            short = np.zeros(words.size + reach + min_words, np.uint32)  # 0 stands beyond both ends of the text
            short[reach:reach + words.size] = np.maximum(words >> np.uint64(32), np.uint64(1))
            right = np.lib.stride_tricks.sliding_window_view(short, min_words)
            left = np.lib.stride_tricks.sliding_window_view(short, reach)[:, ::-1]
            for low in range(0, at.size, _ROWS):
                part = at[low:low + _ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[low:low + _ROWS]), pa.array(np.full(part.size, id_, np.int64)),
                     pa.array(part.astype(np.int32)), pa.nulls(part.size, pa.int64()),
                     _binary(right[part + reach]), _binary(left[part])],
                    ["slot", "id", "start", "window", "right", "left"])
            if crowded.size:
                at = np.flatnonzero(np.isin(least, crowded))
                window = grams(words, min_words)[at]
                slot = mix(window + at.astype(np.uint64) * np.uint64(BASE) + np.uint64(id_ % (1 << 64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot.view(np.int64)), pa.array(np.full(at.size, id_, np.int64)),
                     pa.array(at.astype(np.int32)), pa.array(window.view(np.int64)),
                     pa.nulls(at.size, pa.binary()), pa.nulls(at.size, pa.binary())],
                    ["slot", "id", "start", "window", "right", "left"])


def extend_matches(ids: np.ndarray, right: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
    """Extend the common text of sorted suffixes to both sides.

    ``right`` holds one sorted suffix per row, ``left`` the words before it, nearest first.
    Returns the rows that share a window as wide as ``right`` with another id, how far their
    common text reaches to the left and to the right, and the smallest such id.
    """
    n, width = right.shape
    same = right[1:] == right[:-1]
    common = np.where(same.all(axis=1), width, same.argmin(axis=1))  # words that neighbours share
    room_right, room_left = (right != 0).sum(axis=1), (left != 0).sum(axis=1)
    reach_left, reach_right = np.full(n, -1), np.zeros(n, np.int64)
    other = np.full(n, _NO_ID)
    before = np.zeros(n, np.uint64)
    for back in range(left.shape[1] + 1):
        if back:
            before = mix(before * np.uint64(BASE) + left[:, back - 1])
        run = np.concatenate([[0], np.cumsum(common < width - back)])  # suffixes that share the rest of the window
        row = np.flatnonzero((room_left >= back) & (room_right >= width - back) & (np.bincount(run)[run] > 1))
        if not row.size:
            continue
        key = mix(before[row] + run[row].astype(np.uint64) * np.uint64(BASE))
        order = np.argsort(key)
        row, key = row[order], key[order]
        group = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(group, row.size))
        id_ = ids[row]
        least = np.repeat(np.minimum.reduceat(id_, group), size)
        several = np.repeat(np.maximum.reduceat(id_, group), size) != least
        second = np.repeat(np.minimum.reduceat(np.where(id_ == least, _NO_ID, id_), group), size)
        row, sharer = row[several], np.where(id_ == least, second, least)[several]
        other[row] = np.minimum(other[row], sharer)
        reach_right[row] = np.maximum(reach_right[row], width - back)
        reach_left[row] = back
    row = np.flatnonzero(reach_left >= 0)
    return row, reach_left[row], reach_right[row], other[row]


def _neighbours(batches: Iterator[pa.RecordBatch], min_words: int):
    """Compare sorted suffixes, all those with one minimiser at a time; hashed windows pass."""
    def compare(ids, start, right, left):
        row, back, ahead, other = extend_matches(ids, right, left)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[row]), pa.array((start[row] - back).astype(np.int32)),
             pa.array((start[row] + ahead).astype(np.int32)), pa.array(other), pa.nulls(row.size, pa.int64())],
            ["id", "start", "end", "other_id", "window"])

    held = None
    for batch in batches:
        hashed = batch.filter(batch.column(2).is_valid())
        if len(hashed):
            yield pa.RecordBatch.from_arrays(
                [hashed.column(0), hashed.column(1), pa.nulls(len(hashed), pa.int32()), pa.nulls(len(hashed), pa.int64()),
                 hashed.column(2)], ["id", "start", "end", "other_id", "window"])
        suffixes = batch.filter(batch.column(2).is_null())
        if not len(suffixes):
            continue
        new = [suffixes.column(0).to_numpy(), suffixes.column(1).to_numpy(),
               *(np.frombuffer(b"".join(suffixes.column(i).to_pylist()), np.uint32).reshape(len(suffixes), -1) for i in (3, 4))]
        held = new if held is None else [np.concatenate(pair) for pair in zip(held, new)]
        if len(held[0]) >= _ROWS:
            edges = np.flatnonzero((held[2][1:, :ANCHOR] != held[2][:-1, :ANCHOR]).any(axis=1))
            if edges.size:
                yield compare(*(part[:edges[-1] + 1] for part in held))
                held = [part[edges[-1] + 1:] for part in held]
    if held is not None:
        yield compare(*held)


def _in_several(rows: DataFrame, key: str, *more) -> DataFrame:
    """Keys that are in more than one document, with the ``least`` id that has each."""
    return (rows.groupBy(key).agg(F.min("id").alias("least"), F.max("id").alias("last"), *more)
            .where("least < last").drop("last"))


def _crowded_spans(found: DataFrame, min_words: int) -> DataFrame:
    """Spans of hashed windows that are in several documents; counted within each task first."""
    windows = found.where("window is not null").select("id", "start", "window")
    # stored, so that no grouping below asks for all rows of one window in one task
    shared = windows.join(_in_several(windows, "window"), "window").checkpoint()
    later = shared.where("id > least")
    second = later.groupBy("window").agg(F.min("id").alias("other_id"))
    return (later.select("id", "start", F.col("least").alias("other_id"))
            .unionByName(shared.where("id = least").join(second, "window").select("id", "start", "other_id"))
            .select("id", "start", (F.col("start") + min_words).alias("end"), "other_id"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS, crowd: int = CROWD) -> DataFrame:
    """Find every passage of at least ``min_words`` words that also stands in another document.

    Returns one row per passage of a document: ``id``, ``start`` and ``end`` (word numbers
    from 0, end exclusive; words are separated by white space), ``other_id`` (the smallest
    id that shares at least ``min_words`` words of it) and ``first`` (no smaller id does, so of
    equal passages only the one in the smallest document is first).  Overlapping
    matches are one passage.  Case and punctuation count, white space does not.  Null,
    empty and short texts, and repeats within one document only, give no rows; neither do
    rows without an id.  Rows that share an id are read as one document.

    Words are compared by 32-bit hashes.  One task compares all suffixes of a minimiser that
    stands in at most ``crowd`` places.  Windows of more frequent ones are hashed whole and grouped by
    Spark, so a phrase or passage may stand in any number of documents; both ways find the same passages.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    if min_words < ANCHOR + 8:
        raise ValueError(f"min_words must be at least {ANCHOR + 8}")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    anchors = texts.mapInArrow(lambda batches: _anchors(batches, min_words), "id long, anchor long, n long").checkpoint()
    shared = _in_several(anchors, "anchor", (F.sum("n") > crowd).alias("crowded")).select("anchor", "crowded")
    places = anchors.join(shared, "anchor").groupBy("id").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded"))
    found = (texts.join(places, "id").select("id", "text", "anchors", "crowded")
             .mapInArrow(lambda batches: _suffixes(batches, min_words),
                         "slot long, id long, start int, window long, right binary, left binary")
             .repartition("slot").select("id", "start", "window", "right", "left").sortWithinPartitions("right")
             .mapInArrow(lambda batches: _neighbours(batches, min_words), _FOUND).checkpoint())
    spans = (found.where("window is null").select("id", "start", "end", "other_id")
             .unionByName(_crowded_spans(found, min_words)))
    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    return (spans.withColumn("fresh", (F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))).cast("int"))
            .withColumn("passage", F.sum("fresh").over(upto))
            .groupBy("id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
            .select("id", "start", "end", "other_id", (F.col("id") < F.col("other_id")).alias("first")))
