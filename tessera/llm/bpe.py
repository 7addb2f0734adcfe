"""Byte-level BPE: encode whole texts in parallel chunks, and decode ids to bytes.

A text is first cut into pre-tokens by a pattern; merges never cross them.  Long
texts are cut into overlapping chunks that are pre-tokenised in parallel.  The
pattern looks only ahead, so once two chunks agree on one boundary inside their
overlap they agree on all later ones; there they are stitched.  The pieces are
then encoded one by one, repeated ones from a table.
"""

from __future__ import annotations

import base64
import functools
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 15
OVERLAP = 1 << 10
AHEAD = 4  # a boundary this close to a chunk's end may depend on text beyond it
KEPT_PIECES = 400_000

# The same pieces, found sooner: words come first, since only they may start with a letter.
_split = regex.compile(r""" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_split_ascii = re.compile(r" ?[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\t-\r 0-9A-Za-z]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Pieces(dict):
    """Ids of pre-tokens as little-endian 32-bit bytes, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        found = self.encode(piece)
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode_all(self, pieces: list[str]) -> bytes:
        """The ids of a sequence of pre-tokens; the table starts anew when it is full."""
        if len(self) > KEPT_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, pieces))

    def encode_text(self, text: str | None) -> bytes:
        """The ids of a whole text, pre-tokenised chunk by chunk to bound the list of pieces."""
        out, at, text = [], 0, text or ""
        split = _split_ascii if text.isascii() else _split
        while len(text) - at > 8 * CHUNK:
            pieces = split.findall(text, at, at + 4 * CHUNK)
            # what touches the cut is read again with what follows
            size, end = sum(map(len, pieces)), 4 * CHUNK - AHEAD
            while pieces and size > end:
                size -= len(pieces.pop())
            if not pieces:
                pieces = [split.match(text, at)[0]]
                size = len(pieces[0])
            out.append(self.encode_all(pieces))
            at += size
        out.append(self.encode_all(split.findall(text, at)))
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def rank_pieces(path: str) -> Pieces:
    """The table for a rank file, one for each process."""
    import tiktoken

    ranks = load_ranks(path)
    whole = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    return Pieces(whole.encode_ordinary)


def boundaries(text: str, start: int = 0) -> np.ndarray:
    """Ends of the pre-tokens of ``text``, counted from ``start``."""
    return np.cumsum(np.fromiter(map(len, _split.findall(text)), np.int64)) + start


def stitch(text: str, chunks: list[np.ndarray], size: int, overlap: int) -> np.ndarray:
    """Ends of the pre-tokens of ``text`` from those of its overlapping chunks.

    Chunk ``i`` starts at ``i·size`` and holds ``size + overlap`` characters.  Where two
    chunks share no boundary in their overlap, for instance within a very long word, the
    pattern goes on from the last sure boundary until it meets one of the next chunk.
    """
    sure = chunks[0]
    for i, ends in enumerate(chunks[1:], 1):
        cut = i * size + overlap
        sure = sure[sure <= cut - AHEAD] if cut < len(text) else sure
        common = np.intersect1d(sure[sure >= i * size], ends)
        if common.size:
            sure = np.concatenate((sure[sure <= common[0]], ends[ends > common[0]]))
            continue
        more, at, known = [], int(sure[-1]) if sure.size else 0, set(ends.tolist())
        while at < len(text) and at not in known:
            at = _split.match(text, at).end()
            more.append(at)
        sure = np.concatenate((sure, np.array(more, np.int64), ends[ends > at]))
    return sure


def _short(batches: Iterator[pa.RecordBatch], path: str):
    pieces = rank_pieces(path)
    for batch in batches:
        ids = [pieces.encode_text(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])


def _cut(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for id_, row, text in zip(*(column.to_pylist() for column in batch.columns)):
            starts = range(0, max(len(text) - OVERLAP, 1), CHUNK)
            yield pa.RecordBatch.from_pylist(
                [{"id": id_, "row": row, "part": i, "text": text[at:at + CHUNK + OVERLAP]}
                 for i, at in enumerate(starts)],
                schema=pa.schema([("id", pa.int64()), ("row", pa.int64()), ("part", pa.int32()), ("text", pa.string())]))


def _split_chunks(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        ends = [boundaries(text.as_py(), part * CHUNK).astype("<i8").tobytes()
                for part, text in zip(batch.column(2).to_pylist(), batch.column(3))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.binary())],
                                         ["id", "row", "part", "text", "ends"])


def _join_chunks(group: pa.Table, path: str) -> pa.Table:
    rows = sorted(zip(*(group[name].to_pylist() for name in ("part", "text", "ends"))))
    text = "".join([part[:CHUNK] for _, part, _ in rows[:-1]] + [rows[-1][1]])
    ends = stitch(text, [np.frombuffer(x, "<i8") for *_, x in rows], CHUNK, OVERLAP).tolist()
    pieces, out = rank_pieces(path), []
    for at in range(0, len(ends), CHUNK):
        here = [ends[at - 1] if at else 0, *ends[at:at + CHUNK]]
        out.append(pieces.encode_all([text[a:b] for a, b in zip(here, here[1:])]))
    return pa.table({"id": group["id"][:1], "ids": pa.array([b"".join(out)], pa.binary())})


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``id`` and ``ids`` (little-endian unsigned 32-bit), one row per input row.

    ``ranks_path`` names a rank file that every worker can read.  Ids equal those of the
    same ranks and pattern applied to the text at once, without special tokens.  Null
    counts as empty, and an empty text has no ids.  Texts of up to ``CHUNK`` characters
    are encoded where they are read; longer ones are cut into chunks that spread over the
    cluster.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    short = (rows.where(F.length("text") <= CHUNK)
             .mapInArrow(lambda batches: _short(batches, ranks_path), "id long, ids binary"))
    chunks = (rows.where(F.length("text") > CHUNK).select("id", F.monotonically_increasing_id().alias("row"), "text")
              .mapInArrow(_cut, "id long, row long, part int, text string")
              .repartition("row", "part")
              .mapInArrow(_split_chunks, "id long, row long, part int, text string, ends binary"))
    long = chunks.groupBy("row").applyInArrow(lambda group: _join_chunks(group, ranks_path), "id long, ids binary")
    return short.unionByName(long)


@functools.lru_cache(maxsize=2)
def _tokens(path: str) -> list[bytes]:
    ranks = load_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decode_ids(ids: bytes | None, tokens: list[bytes]) -> bytes:
    """The tokens' bytes, one after the other."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded`` (the text's UTF-8 bytes) to rows of ``id`` and ``ids``; null ids give no bytes."""

    def run(batches):
        tokens = _tokens(ranks_path)
        for batch in batches:
            texts = [decode_ids(ids.as_py(), tokens) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["id", "ids", "decoded"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids binary, decoded binary")
