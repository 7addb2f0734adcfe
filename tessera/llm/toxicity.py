"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is read in passages of ``WINDOW`` words.  A passage is the mean of the
embeddings of its character n-grams, word borders included, followed by a linear
softmax over the two classes; embeddings and softmax are trained together.  A
misspelt insult shares most n-grams with the known one, and so its vectors.  A
document is as toxic as its most toxic passage, so length does not dilute it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import BASE, IS_SPACE, powers

SIZES = (3, 4, 5)
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
WINDOW = 12
LEAST_NGRAMS = 40  # a shorter passage counts as filled up with neutral n-grams
CLASS_SHARES = (0.65, 0.35)  # of the loss; toxic texts are the rarer kind
BATCH = 64
BLOCK = 1 << 16


@dataclass
class Model:
    """``table``: each n-gram's embedding times the softmax's difference of classes; ``bias``: likewise."""

    table: np.ndarray
    bias: float


def _lowered(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)


def _blocks(data: np.ndarray) -> Iterator[np.ndarray]:
    """Pieces of a text as bytes with one space around each word, words that repeat the last one left out."""
    at = 0
    while at < data.size:
        end = at + BLOCK
        while end < data.size and not IS_SPACE[data[end]]:
            end += 1
        part = np.full(min(end, data.size) - at + 2, 32, np.uint8)
        part[1:-1] = data[at:end]
        space = IS_SPACE[part]
        keep = np.ones(part.size, bool)
        keep[1:] = ~(space[1:] & space[:-1])
        part, space = part[keep], space[keep]
        part[space] = 32
        at = end
        start = np.flatnonzero(space)[:-1]
        if not start.size:
            continue
        size = np.diff(start, append=part.size - 1)
        place = np.arange(part.size - 1) - np.repeat(start, size)
        word = np.add.reduceat(part[:-1] * powers(BASE, int(size.max()))[place], start)
        fresh = np.ones(start.size, bool)
        fresh[1:] = word[1:] != word[:-1]
        yield part if fresh.all() else np.append(part[:-1][np.repeat(fresh, size)], np.uint8(32))


def _passages(part: np.ndarray, window: int) -> np.ndarray:
    """Where each passage of ``window`` words starts."""
    return np.flatnonzero(part == 32)[:-1][::window]


def _ngrams(part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the bucket of the n-gram at each place, and whether it lies within one word and its spaces."""
    gaps = np.cumsum(part == 32, dtype=np.int32)
    wide = part.astype(np.uint64)
    code = wide
    for n in range(2, min(max(SIZES), part.size) + 1):
        code = code[:-1] * np.uint64(0x100000001B3) + wide[n - 1:]
        if n in SIZES:
            bucket = ((code * np.uint64(BASE)) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
            yield bucket, gaps[n - 2:n - 2 + code.size] == gaps[:code.size]


def score_text(text: str | None, model: Model, window: int = WINDOW) -> float:
    """Probability of class 1 for a whole text: that of its most toxic passage."""
    best = None
    for part in _blocks(_lowered(text)):
        total, count = np.zeros(part.size, np.float32), np.zeros(part.size, np.float32)
        for bucket, inside in _ngrams(part):
            total[:bucket.size] += model.table[bucket] * inside
            count[:bucket.size] += inside
        start = _passages(part, window)
        means = np.add.reduceat(total, start) / np.maximum(np.add.reduceat(count, start), LEAST_NGRAMS)
        best = max(float(means.max()), -np.inf if best is None else best)
    logit = model.bias + (best or 0.0)
    return float(1 / (1 + np.exp(-np.clip(logit, -40, 40))))


def _bags(texts: Sequence[str | None], window: int):
    """N-gram buckets of all passages, each passage's start among them, and its text's number."""
    buckets, starts, texts_of, size = [], [], [], 0
    for k, text in enumerate(texts):
        for part in _blocks(_lowered(text)):
            found = [(np.flatnonzero(inside), bucket[inside]) for bucket, inside in _ngrams(part)]
            place = np.concatenate([x for x, _ in found])
            owner = np.searchsorted(_passages(part, window), place, "right")
            order = np.argsort(owner, kind="stable")
            first = np.flatnonzero(np.diff(owner[order], prepend=-1))
            buckets.append(np.concatenate([x for _, x in found])[order].astype(np.int32))
            starts.append(first + size)
            texts_of.append(np.full(first.size, k))
            size += place.size
    if not buckets:
        return np.empty(0, np.int32), np.empty(0, int), np.empty(0, int)
    return np.concatenate(buckets), np.concatenate(starts), np.concatenate(texts_of)


def train(texts: Sequence[str | None], labels: Sequence[int], dim: int = 8, epochs: int = 30,
          window: int = WINDOW, rate: float = 0.5, min_texts: int = 3, seed: int = 1) -> Model:
    """Fit embeddings and softmax together by Adagrad on the cross-entropy of documents.

    A document's loss is that of its most toxic passage under the current model; in the
    first epochs all passages of toxic documents and as many others take part, so that
    passages with insults stand out.  Of clean documents the three worst passages count.
    With one class only, the model predicts that class everywhere.
    """
    labels = np.asarray(labels, float)
    bucket, start, text_of = _bags(texts, window)
    if not start.size or labels.min() == labels.max():
        share = float(labels.mean()) if labels.size else 0.0
        return Model(np.zeros(BUCKETS, np.float32), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, dim))
    weight = rng.normal(0, 0.1, (dim, 2))
    bias = np.zeros(2)
    past = [np.full_like(x, 1e-6) for x in (embed, weight, bias)]
    length = np.diff(np.append(start, bucket.size))
    scale = np.maximum(length, LEAST_NGRAMS)
    texts_with = np.zeros(BUCKETS, np.int32)
    for found in np.split(bucket, start[np.flatnonzero(np.diff(text_of)) + 1]):
        texts_with[np.unique(found)] += 1
    known = texts_with >= min_texts
    embed[~known] = 0  # and they stay so: an n-gram of one text says nothing about others
    target = labels[text_of]

    def means(chosen):
        rows = np.repeat(start[chosen] - np.concatenate(([0], np.cumsum(length[chosen])[:-1])), length[chosen])
        ids = bucket[rows + np.arange(rows.size)]
        first = np.concatenate(([0], np.cumsum(length[chosen])[:-1]))
        return ids, np.add.reduceat(embed[ids], first, axis=0) / scale[chosen, None]

    for epoch in range(epochs):
        if epoch < 3:
            chosen = np.flatnonzero((target > 0) | (rng.random(start.size) < (target > 0).mean()))
        else:
            table = embed @ (weight[:, 1] - weight[:, 0])
            value = np.add.reduceat(table[bucket], start) / scale
            order = np.lexsort((-value, text_of))
            first = np.flatnonzero(np.diff(text_of[order], prepend=-1))
            nth = np.arange(order.size) - np.repeat(first, np.diff(first, append=order.size))
            chosen = order[nth < np.where(target[order] > 0, 1, 3)]
        share = target[chosen].mean()
        balance = np.where(target > 0, CLASS_SHARES[1] / max(share, 1e-9), CLASS_SHARES[0] / max(1 - share, 1e-9))
        chosen = rng.permutation(chosen)
        for at in range(0, chosen.size, BATCH):
            batch = chosen[at:at + BATCH]
            ids, mean = means(batch)
            logits = mean @ weight + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            odds /= odds.sum(1, keepdims=True)
            odds[np.arange(batch.size), target[batch].astype(int)] -= 1
            odds *= balance[batch, None] / batch.size
            back = np.repeat(odds @ weight.T / scale[batch, None], length[batch], axis=0)
            touched, where = np.unique(ids, return_inverse=True)
            slope = np.stack([np.bincount(where, back[:, j], touched.size) for j in range(dim)], axis=1)
            past[0][touched] += slope ** 2
            embed[touched] -= rate * slope / np.sqrt(past[0][touched]) * known[touched, None]
            for value, change, old in ((weight, mean.T @ odds, past[1]), (bias, odds.sum(0), past[2])):
                old += change ** 2
                value -= rate * 0.2 * change / np.sqrt(old)
    return Model((embed @ (weight[:, 1] - weight[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
        sample_rows: int = 4000, sample_chars: int = 8_000_000, longest_chars: int = 100_000) -> Model:
    """Train on at most ``sample_rows`` documents of ``docs`` that ``labels`` marks with 0 or 1.

    The sample takes labels in the order of their hashed ids, up to half of them from each
    class, so it is the same on every run.  From each class it keeps texts up to half of
    ``sample_chars`` together, without those longer than ``longest_chars``.  Only labels are sorted;
    the sample's ids go to all tasks, and only its texts leave them.  Rows without an id are left
    out; of repeated ones, the one with the larger label and text counts.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null")
    order = (F.xxhash64("id"), "id")
    chosen = reduce(DataFrame.unionByName, [
        marks.where(F.col("label") == label).orderBy(*order).limit(sample_rows // 2) for label in (1, 0)])
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .where(F.length("text") <= longest_chars).join(F.broadcast(chosen), "id")
            .groupBy("id").agg(F.max(F.struct("label", "text")).alias("row")).orderBy(*order).select("row.*"))
    texts, found, size = [], [], {0: 0, 1: 0}
    for row in rows.toLocalIterator():
        size[row.label] += len(row.text)
        if size[row.label] <= sample_chars // 2:
            texts.append(row.text)
            found.append(row.label)
    return train(texts, found)


def score_rows(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add ``score_col`` (0 to 1) to every row, from its whole text.

    Null and empty texts get the score of a text without n-grams.  The broadcast model has
    a fixed size, half a megabyte.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([score_text(x.as_py(), shared.value) for x in column], pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(run, "double")(F.col(text_col)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id`` and ``score``, one row per input row."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return score_rows(rows, model, score_col="score").select("id", "score")
