"""Near-duplicate lines across documents by MinHash over characters.

Equal lines collapse first.  A line's signature holds the smallest hash of its
character runs in each of ``BANDS·ROWS`` bins; lines that agree in a band meet in a
bucket, and the exact Jaccard similarity of their character runs decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bucket_links import among, similar_groups
from tessera.llm.components import ensure_checkpoint_dir
from tessera.llm.text import BASE, mix

SHINGLE = 6
THRESHOLD = 0.8
BANDS = 12
ROWS = 4
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
# characters hashed at a time; larger arrays leave the processor's cache
_BLOCK = 1 << 16


def character_runs(lines: list[str], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` characters, line after line, and how many each line has."""
    code = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    count = np.maximum(length - size + 1, 0)
    n = code.size - size + 1
    if n <= 0 or not count.any():
        return np.empty(0, np.uint64), count
    run = code[:n].copy()
    for i in range(1, size):
        run *= np.uint64(BASE)
        run += code[i:i + n]
    start = np.cumsum(length) - length
    if len(lines) == 1:
        return mix(run), count
    inside = np.zeros(code.size + 1, np.int8)
    np.add.at(inside, start[count > 0], 1)
    np.add.at(inside, (start + count)[count > 0], -1)
    return mix(run[np.cumsum(inside[:n]).astype(bool)]), count


def signatures(lines: list[str], size: int, bins: int) -> np.ndarray:
    """One row of ``bins`` hashes per line with at least one run; empty bins borrow from the next full one."""
    runs, count = character_runs(lines, size)
    count = count[count > 0]
    table = np.full(count.size * bins, _EMPTY)
    owner = np.repeat(np.arange(count.size) * bins, count)
    # the remainder, by a division that NumPy does for many values at once
    np.minimum.at(table, owner + (runs - runs // np.uint64(bins) * np.uint64(bins)).view(np.int64), runs)
    gap = np.flatnonzero(table == _EMPTY)
    following = np.where(gap % bins == bins - 1, gap - bins + 1, gap + 1)
    while gap.size:
        lent = table[following]
        full = lent != _EMPTY
        table[gap[full]] = lent[full] * np.uint64(BASE) ^ np.uint64(1)
        gap, following = gap[~full], following[~full]
    return table.reshape(-1, bins)


def _band_codes(lines: list[str], size: int, bands: int, rows: int) -> np.ndarray:
    table = signatures(lines, size, bands * rows).reshape(-1, bands, rows)
    code = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), table.shape[:2])
    for i in range(rows):
        code = mix(code * np.uint64(BASE) + table[:, :, i])
    return code.view(np.int64).ravel()


def _sign(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int):
    """The bands of each line of at least ``size`` characters, once per batch."""
    for batch in batches:
        ids, lines = batch.columns
        length = pc.utf8_length(lines).to_numpy()
        signed = np.sort(np.unique(ids.to_numpy(), return_index=True)[1])
        signed = signed[length[signed] >= size]
        block = np.cumsum(length[signed]) // _BLOCK
        codes = [_band_codes(lines.take(pa.array(part)).to_pylist(), size, bands, rows)
                 for part in np.split(signed, np.flatnonzero(np.diff(block)) + 1) if part.size]
        values = pa.array(np.concatenate(codes) if codes else np.empty(0, np.int64))
        ends = pa.array(np.arange(signed.size + 1, dtype=np.int32) * bands)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(signed)), pa.ListArray.from_arrays(ends, values)], ["id", "bands"])


def duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                    size: int = SHINGLE, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group equal and similar lines of all documents, and keep one line of each group.

    Returns one row per line that has a character other than white space: ``id``,
    ``line_no`` (from 0), ``group_id`` and ``kept``.  A group is a component over links of
    lines whose sets of ``size``-character runs are at least ``threshold`` similar; shorter
    lines group with equal ones only.  The first line of a group by document id and line
    number is kept.  Null and blank texts have no rows, nor do rows without an id; rows
    that share an id and a line number stand or fall together.  Lines are told apart by a
    64-bit hash.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("id"), F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("line_no", "line"))
             .where(F.col("line").rlike("[^ \\t\\x0B\\f\\r]")))
    keyed = lines.select("id", "line_no", F.xxhash64("line").alias("line_id"), "line")
    signed = keyed.select("line_id", "line").mapInArrow(lambda batches: _sign(batches, size, bands, rows),
                                                        "id long, bands array<long>")

    def texts_of(ids: DataFrame) -> DataFrame:
        # only lines that share a bucket leave their tasks
        seen, shared = among(ids, "line_id")
        return (keyed.join(F.broadcast(seen), shared, "left_semi")
                .select(F.col("line_id").alias("id"), F.col("line").alias("text")).distinct())

    merged = similar_groups(signed, texts_of, lambda found: character_runs(found, size), threshold, short=True)
    grouped = (keyed.select("id", "line_no", "line_id")
               .join(merged.select(F.col("id").alias("line_id"), "component"), "line_id", "left")
               .select("id", "line_no", F.coalesce("component", "line_id").alias("group_id")))
    first = (grouped.groupBy("group_id").agg(F.min(F.struct("id", "line_no")).alias("first"))
             .select("group_id", "first.id", "first.line_no", F.lit(True).alias("kept")))
    # joined by line, not by group: one group may hold a large share of all lines
    return (grouped.join(first, ["id", "line_no", "group_id"], "left")
            .select("id", "line_no", "group_id", F.coalesce("kept", F.lit(False)).alias("kept")))
