"""Token ids stored as grammar-compressed shards that can be read document by document.

Texts are encoded in the order of their ids, an end id after each, and packed into
blocks.  In each block frequent pairs of neighbouring ids are replaced by new ids,
again and again (Re-Pair), for a fixed number of passes and as long as pairs are frequent;
rarer repetition stays as it is.  A block stores its rules, how many ids each new id
stands for, and where each document starts, so one document, or any stretch of it, can be
read without expanding the rest.  Blocks are rows of a Parquet table.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.bpe import Pieces
from tessera.llm.text import BASE

BLOCK_IDS = 1 << 20
PASSES = 8
LEAST_PAIRS = 64
SLOT_BITS = 17
END_ID = 2

# ``part`` numbers the ranges of ids in order; ``before`` counts the ids of the same part ahead of the block
BLOCK = ("part int, before long, n_ids long, doc_ids binary, doc_starts binary, doc_sizes binary, "
         "base long, rules binary, rule_sizes binary, body binary")


@dataclass
class Grammar:
    """``body`` holds ids below ``base`` and rules above it; rule ``base + i`` stands for ``rules[i]``."""

    base: int
    rules: np.ndarray
    body: np.ndarray

    @classmethod
    def of(cls, block: dict) -> Grammar:
        """The grammar stored in a block."""
        return cls(block["base"], np.frombuffer(block["rules"], "<u4").reshape(-1, 2).astype(np.int64),
                   np.frombuffer(block["body"], "<u4"))

    def sizes(self) -> np.ndarray:
        """How many original ids each rule stands for."""
        out = []
        for pair in self.rules.tolist():
            out.append(sum(1 if x < self.base else out[x - self.base] for x in pair))
        return np.array(out, np.int64)

    def expand(self, part: np.ndarray) -> np.ndarray:
        """The original ids of a part of the body."""
        # a rule names earlier ones only, so each is written out once; the ids themselves come before them
        rules = []
        for pair in self.rules.tolist():
            rules.append(b"".join(x.to_bytes(4, "little") if x < self.base else rules[x - self.base] for x in pair))
        ids = np.concatenate((np.arange(self.base, dtype="<u4"), np.frombuffer(b"".join(rules), "<u4")))
        size = np.ones(self.base + len(rules), np.int64)
        size[self.base:] = [len(rule) // 4 for rule in rules]
        start, n = np.cumsum(size) - size, size[part]
        at = np.repeat(start[part] - np.cumsum(n) + n, n)
        at += np.arange(at.size)
        return ids[at]


def compress(ids: np.ndarray, base: int, end_id: int = END_ID, passes: int = PASSES,
             least: int = LEAST_PAIRS) -> Grammar:
    """Replace frequent pairs by new ids, most frequent ones first; pairs with ``end_id`` stay.

    Each pass replaces all pairs at least an eighth as frequent as the most frequent one.
    Pairs are counted in a hash table; of pairs in one slot, one is looked at in each pass.
    Only slots that hold enough pairs of any kind are looked into.
    """
    body, rules, top = ids.astype(np.uint32), [np.empty((0, 2), np.int64)], base
    slots = 1 << SLOT_BITS
    held = np.zeros(slots, np.uint64)
    for _ in range(passes):
        if body.size < 2:
            break
        # the upper bits of (left << 32 | right) * BASE
        hashed = np.multiply(body, np.uint64(BASE), dtype=np.uint64)
        slot = hashed[:-1] << np.uint64(32)
        slot += hashed[1:]
        slot >>= np.uint64(64 - SLOT_BITS)
        slot = slot.view(np.int64)
        end = np.flatnonzero(body == end_id)
        slot[end[end < slot.size]] = slots
        slot[end[end > 0] - 1] = slots
        filled = np.bincount(slot, minlength=slots + 1)
        filled[slots] = 0
        enough, most = None, int(filled.max())
        # a slot of several pairs may promise too much: then less is enough
        while enough is None or max(least, most // 8) < enough:
            enough = max(least, most // 8)
            place = np.flatnonzero((filled >= enough)[slot])
            near = slot[place]
            code = body[place].astype(np.uint64) << np.uint64(32) | body[place + 1]
            held[near] = code
            same = held[near] == code
            count = np.bincount(near[same], minlength=slots)
            most = int(count.max())
        chosen = np.flatnonzero(count >= max(least, most // 8))
        if not chosen.size:
            break
        name = np.zeros(slots, np.uint32)
        name[chosen] = np.arange(top, top + chosen.size)
        new = name[near] * same
        place, new = place[new > 0], new[new > 0]
        # of overlapping pairs every second one is replaced, from the left
        run = np.flatnonzero(np.diff(place, prepend=-2) != 1)
        turn = (np.arange(place.size) - np.repeat(run, np.diff(run, append=place.size))) % 2 == 0
        place = place[turn]
        body[place] = new[turn]
        keep = np.ones(body.size, bool)
        keep[place + 1] = False
        body = body[keep]
        rules.append(np.stack((held[chosen] >> np.uint64(32), held[chosen] & np.uint64(0xFFFFFFFF)), axis=1).astype(np.int64))
        top += chosen.size
    return Grammar(base, np.concatenate(rules), body)


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {byte: 256 + i for i, byte in enumerate(others)}


@functools.lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[Pieces, int]:
    """The library's merges, asked for one pre-token at a time, and the number of ids.

    Asking the model itself leaves out what does not change a pre-token; strings of special
    tokens in a text are ordinary text.
    """
    from tokenizers import Tokenizer

    library, letters = Tokenizer.from_file(path), _byte_letters()
    merge = library.model.tokenize
    return (Pieces(lambda piece: [x.id for x in merge(piece.encode().decode("latin-1").translate(letters))]),
            library.get_vocab_size())


_ARROW = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.binary()),
                    ("doc_starts", pa.binary()), ("doc_sizes", pa.binary()), ("base", pa.int64()), ("rules", pa.binary()),
                    ("rule_sizes", pa.binary()), ("body", pa.binary())])


def _pack(batches: Iterator[pa.RecordBatch], path: str, end_id: int):
    pieces, base = _vocabulary(path)
    end = np.array([end_id], "<u4").tobytes()
    docs, parts, size, before = [], [], 0, 0

    def block():
        ids = np.frombuffer(b"".join(parts), "<u4")
        grammar = compress(ids, base, end_id)
        starts = np.concatenate(([0], np.flatnonzero(grammar.body == end_id) + 1))
        # an end id inside a text would start no document: those at the documents' ends count
        ends = np.cumsum([len(x) // 4 for x in parts])
        marks = np.searchsorted(np.flatnonzero(ids == end_id), ends - 1)
        starts = np.concatenate(([0], starts[1:][marks]))
        return pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "before": before, "n_ids": ids.size,
            "doc_ids": np.array(docs, "<i8").tobytes(), "doc_starts": starts.astype("<i8").tobytes(),
            "doc_sizes": np.diff(ends, prepend=0).astype("<i8").tobytes(),
            "base": base, "rules": grammar.rules.astype("<u4").tobytes(),
            "rule_sizes": grammar.sizes().astype("<i8").tobytes(), "body": grammar.body.astype("<u4").tobytes(),
        }], schema=_ARROW)

    for batch in batches:
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            docs.append(id_)
            parts.append(pieces.encode_text(text.as_py()) + end)
            size += len(parts[-1]) // 4
            if size >= BLOCK_IDS:
                yield block()
                docs, parts, size, before = [], [], 0, before + size
    if docs:
        yield block()


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID) -> None:
    """Encode every whole text and write blocks in ascending id order to a new folder ``path``.

    Null counts as empty; an empty text has only its end id.  Rows that share an id follow
    each other, in the order of their texts' hashes.  Rows without an id are left out.  An
    empty table gives an empty folder of shards.
    """
    (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
     .where("id is not null").repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(lambda batches: _pack(batches, tokenizer_path, end_id), BLOCK).write.parquet(path))


def read_document(block: dict, number: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids ``start`` to ``stop`` of one document of a block (default: all, its end id included).

    Only the part of the block that holds these ids is expanded.
    """
    grammar, starts = Grammar.of(block), np.frombuffer(block["doc_starts"], "<i8")
    part = grammar.body[starts[number]:starts[number + 1]]
    size = np.ones(part.size, np.int64)
    size[part >= grammar.base] = np.frombuffer(block["rule_sizes"], "<i8")[part[part >= grammar.base] - grammar.base]
    ends = np.cumsum(size)
    stop = int(ends[-1]) if stop is None else min(stop, int(ends[-1]))
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = start - int(ends[first - 1]) if first else start
    return grammar.expand(part[first:last])[skipped:skipped + max(stop - start, 0)]


def _unpack(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for block in batch.to_pylist():
            grammar = Grammar.of(block)
            sizes = np.frombuffer(block["doc_sizes"], "<i8")
            ends = np.cumsum(sizes)
            ids = grammar.expand(grammar.body).tobytes()
            for at in range(0, sizes.size, 512):
                here = slice(at, at + 512)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(block["doc_ids"], "<i8")[here]),
                     pa.array((ends - sizes)[here] + block["ahead"] + block["before"]), pa.array(sizes[here]),
                     pa.array([ids[4 * (e - n):4 * e] for e, n in zip(ends[here].tolist(), sizes[here].tolist())],
                              pa.binary())], ["id", "start", "n_ids", "ids"])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents back: ``id``, ``start`` (ids of all documents before it), ``n_ids`` and ``ids``.

    Blocks stay where they are read: each knows its place in its part, and only the sizes of the
    parts, one number for each task that wrote, are summed in order and sent to all tasks.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    return (blocks.join(F.broadcast(ahead), "part")
            .mapInArrow(_unpack, "id long, start long, n_ids long, ids binary"))
