"""Language identification by a small convolutional network over bytes.

A text is read in windows of ``WINDOW`` bytes that together cover all of it.  Each byte has an
embedding; filters of several widths slide over the window, each keeps its largest
answer, and a softmax over these names the language.  A document's probabilities are the mean
of its windows', weighted by how many letters each holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
WIDEST = max(WIDTHS)
PLACES = WINDOW - WIDEST + 1
DIM = 8
BLOCK = 16  # windows in one matrix product
UNKNOWN = "und"

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IS_LETTER = ((_LOWER >= 97) & (_LOWER <= 122)) | (_BYTES >= 128)


@dataclass
class Model:
    """``embed``: one row a byte; ``filters``: one column a filter, zero beyond its width; ``out``: the softmax."""

    labels: list[str]
    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _starts(size: int) -> np.ndarray:
    """Where the windows of a text start, so that every filter meets every place of it."""
    return np.arange(0, max(size - WIDEST + 1, 1), PLACES)


def _patches(model: Model, windows: np.ndarray) -> np.ndarray:
    """The embedded bytes under the widest filter at each place: (windows × places, width × dim)."""
    known = model.embed.take(windows, axis=0)
    rows, row, step, item = len(windows), *known.strides
    view = np.lib.stride_tricks.as_strided(known, (rows, PLACES, WIDEST * DIM), (row, step, item))
    return view.reshape(rows * PLACES, WIDEST * DIM)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def _probabilities(model: Model, windows: np.ndarray) -> np.ndarray:
    answers = (_patches(model, windows) @ model.filters).reshape(len(windows), PLACES, -1)
    while answers.shape[1] > 1:  # the largest answer over all places; halving keeps memory access in long runs
        half = (answers.shape[1] + 1) // 2
        answers = np.maximum(answers[:, :half], answers[:, -half:])
    return _softmax(np.maximum(answers[:, 0] + model.bias, 0) @ model.out + model.out_bias)


def identify_texts(texts: Sequence[str | None], model: Model) -> list[tuple[str, float]]:
    """Language and probability of each whole text; ``und`` and 0 for a text without letters."""
    known = [_bytes(text) for text in texts]
    gap = np.full(WINDOW, 32, np.uint8)
    data = _LOWER[np.concatenate([part for text in known for part in (text, gap)])] if known else gap
    begin = np.cumsum([0] + [text.size + WINDOW for text in known])
    starts = [_starts(text.size) for text in known]
    start = np.concatenate([s + b for s, b in zip(starts, begin)]) if known else np.empty(0, int)
    first = np.cumsum([0] + [s.size for s in starts])
    chance, letters = np.empty((start.size, len(model.labels))), np.empty(start.size)
    for at in range(0, start.size, BLOCK):
        windows = data[start[at:at + BLOCK, None] + np.arange(WINDOW)]
        chance[at:at + BLOCK] = _probabilities(model, windows)
        letters[at:at + BLOCK] = _IS_LETTER[windows].sum(1)
    found = []
    for k, text in enumerate(texts):
        if not any(map(str.isalpha, text or "")):
            found.append((UNKNOWN, 0.0))
            continue
        part = slice(first[k], first[k + 1])
        mean = letters[part] @ chance[part] / letters[part].sum()
        best = int(mean.argmax())
        found.append((model.labels[best], float(min(mean[best], 1.0))))
    return found


def train(windows: np.ndarray, labels: Sequence[str], filters: int = 12, epochs: int = 5, batch: int = 64,
          rate: float = 0.01, seed: int = 1) -> Model:
    """Fit all parts together by Adam on the cross-entropy of windows; ``filters`` is their number for each width."""
    names, target = np.unique(np.asarray(labels, object).astype(str), return_inverse=True)
    rng = np.random.default_rng(seed)
    width = np.repeat(WIDTHS, filters)
    mask = (np.arange(WIDEST * DIM)[:, None] < width * DIM).astype(np.float32)
    draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    model = Model(names.tolist(), draw(0.5, 256, DIM), draw(0.3, WIDEST * DIM, width.size) * mask,
                  np.zeros(width.size, np.float32), draw(0.1, width.size, names.size), np.zeros(names.size, np.float32))
    parts = [model.embed, model.filters, model.bias, model.out, model.out_bias]
    mean, square, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    share = np.bincount(target, minlength=names.size) / target.size
    for epoch in range(epochs):
        order = rng.permutation(target.size)
        for at in range(0, order.size, batch):
            rows = order[at:at + batch]
            x, t, n = windows[rows], target[rows], rows.size
            patches = _patches(model, x)
            answers = (patches @ model.filters).reshape(n, PLACES, -1)
            place = answers.argmax(1)
            best = np.take_along_axis(answers, place[:, None], 1)[:, 0] + model.bias
            hidden = np.maximum(best, 0)
            error = _softmax(hidden @ model.out + model.out_bias)
            error[np.arange(n), t] -= 1
            error *= (1 / (share[t] * names.size * n))[:, None].astype(np.float32)
            back = error @ model.out.T * (best > 0)
            under = patches.reshape(n, PLACES, -1)[np.arange(n)[:, None], place]
            down = (back[:, :, None, None] * model.filters.T.reshape(-1, WIDEST, DIM)).reshape(-1, DIM)
            seen = x[np.arange(n)[:, None, None], place[:, :, None] + np.arange(WIDEST)].ravel()
            slopes = [np.stack([np.bincount(seen, down[:, j], 256) for j in range(DIM)], 1),
                      np.einsum("nf,nfk->kf", back, under) * mask, back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            speed = rate * (1 - 0.8 * epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for value, slope, m, s in zip(parts, slopes, mean, square):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope ** 2 - s)
                value -= speed * m / (np.sqrt(s) + 1e-7)
    return model


def cut_windows(text: str | None, count: int) -> np.ndarray:
    """At most ``count`` windows of a text, spread evenly over the whole of it."""
    known = _bytes(text)
    data = np.full(known.size + WINDOW, 32, np.uint8)
    data[:known.size] = _LOWER[known]
    start = _starts(known.size)
    chosen = start[np.unique(np.linspace(0, start.size - 1, count).astype(int))]
    return data[chosen[:, None] + np.arange(WINDOW)]


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id",
        sample_rows: int = 1600, sample_windows: int = 4) -> Model:
    """Train on ``sample_windows`` windows of each of at most ``sample_rows`` texts, dealt evenly over the labels.

    Texts are chosen by their hashed ids, so the sample is the same on every run; only ids
    and labels are read for that, and only windows of chosen texts leave a task.  Rows
    without id, label or text are left out.  Raises ``ValueError`` if there is no label, or more than ``sample_rows``.
    """
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"))
            .where("id is not null and label is not null and text is not null"))
    sizes = rows.groupBy("label").agg(F.count("*").alias("size")).limit(sample_rows + 1).collect()
    if not 1 <= len(sizes) <= sample_rows:
        raise ValueError(f"cannot learn {len(sizes)} languages from {sample_rows} texts")
    each = sample_rows // len(sizes)
    # a language's share of hashes that holds enough texts; only these are ranked
    shares = rows.sparkSession.createDataFrame([(r.label, min(1.0, (2 * each + 50) / r.size)) for r in sizes], "label string, share double")
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    turn = F.row_number().over(Window.partitionBy("label").orderBy("place", "id"))
    chosen = (rows.select("label", "id", place.alias("place")).join(F.broadcast(shares), "label").where("place < share")
              .withColumn("turn", turn).where(F.col("turn") <= each).select("id").distinct())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut_windows(text, sample_windows).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.string()), batch.column("label"), pa.array(found, pa.binary())],
                                             ["id", "label", "windows"])

    sample = (rows.join(F.broadcast(chosen), "id").select("id", "label", "text")
              .mapInArrow(cut, "id string, label string, windows binary")
              .groupBy("id").agg(F.min(F.struct("label", "windows")).alias("row")).orderBy("id").collect())
    windows = [np.frombuffer(r.row.windows, np.uint8).reshape(-1, WINDOW) for r in sample]
    return train(np.concatenate(windows), np.repeat([r.row.label for r in sample], [len(w) for w in windows]))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``id``, ``lang_pred`` and ``score`` (0 to 1), one row per input row.

    Null texts and texts without a letter get ``und`` and 0.  The broadcast model takes some kilobytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = identify_texts(batch.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, lang_pred string, score double"))
