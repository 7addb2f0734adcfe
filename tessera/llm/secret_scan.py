"""Secrets in texts, found by one automaton for all rules.

A rule is a beginning and a class of characters that must follow often enough.
All rules are compiled into one deterministic automaton (subset construction, then
minimisation) whose transitions are an array.  A batch of texts is read once, byte
by byte, in many places side by side.  The automaton asks for up to ``SIGNAL`` characters of
a rule's tail, because longer counts multiply its states.  A byte that leads back to the start from every
state cannot lie in a secret, so texts can be cut there; where the automaton accepts,
the rules' expressions give the exact spans of the piece.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANE = 512
SIGNAL = 8


@dataclass(frozen=True)
class Rule:
    """``head`` (letters in either case if ``fold``), then at least ``least`` characters of ``tail``."""

    name: str
    head: str
    tail: str
    least: int
    fold: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 12, True),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
    Rule("github", "gh[opsu]_", "[A-Za-z0-9]", 36),
    Rule("private_key", r"-----BEGIN\x20[A-Z\x20]*PRIVATE\x20KEY----", "-", 1),
)


class _Nfa:
    """Moves on sets of bytes and empty moves; built from the small part of expressions that rules use."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, pattern: str, at: int, fold: bool) -> int:
        """Append ``pattern`` after state ``at``; return the state where it ends."""
        end, rest = self._choice(pattern, 0, at, fold)
        if rest != len(pattern):
            raise ValueError(f"cannot read {pattern!r} from {rest}")
        return end

    def _choice(self, p, i, at, fold):
        end = self.state()
        while True:
            start = self.state()
            self.free[at].append(start)
            last, i = self._sequence(p, i, start, fold)
            self.free[last].append(end)
            if i >= len(p) or p[i] != "|":
                return end, i
            i += 1

    def _sequence(self, p, i, at, fold):
        while i < len(p) and p[i] not in "|)":
            start = self.state()
            self.free[at].append(start)
            if p[i] == "(":
                end, i = self._choice(p, i + 1, start, fold)
                i += 1
            else:
                chars, i = self._class(p, i, fold)
                end = self.state()
                self.moves[start].append((chars, end))
            if i < len(p) and p[i] in "?*+":
                if p[i] != "+":
                    self.free[start].append(end)
                if p[i] != "?":
                    self.free[end].append(start)
                i += 1
            at = self.state()
            self.free[end].append(at)
        return at, i

    def _class(self, p, i, fold):
        def one(i):
            if p[i] != "\\":
                return ord(p[i]), i + 1
            return (int(p[i + 2:i + 4], 16), i + 4) if p[i + 1] == "x" else (ord(p[i + 1]), i + 2)

        if p[i] != "[":
            c, i = one(i)
            chars = {c}
        else:
            chars, i = set(), i + 1
            while p[i] != "]":
                c, i = one(i)
                if p[i] == "-" and p[i + 1] != "]":
                    last, i = one(i + 1)
                    chars.update(range(c, last + 1))
                else:
                    chars.add(c)
            i += 1
        if fold:
            chars |= {ord(x) for c in chars for x in (chr(c).lower(), chr(c).upper()) if c < 128}
        return frozenset(chars), i


@dataclass
class Automaton:
    """``step[state·256 + byte]`` is the next state; state 0 is the start."""

    step: np.ndarray
    accepts: np.ndarray
    resets: np.ndarray


@functools.lru_cache(maxsize=4)
def compile_rules(rules: Sequence[Rule] = RULES) -> Automaton:
    """One minimal automaton that accepts wherever the signal of any rule has been read."""
    nfa = _Nfa()
    start, final = nfa.state(), nfa.state()
    for rule in rules:
        at = nfa.add(rule.head, start, rule.fold) if rule.head else start
        for _ in range(min(rule.least, SIGNAL)):
            at = nfa.add(rule.tail, at, False)
        nfa.free[at].append(final)

    def closed(states):
        found, todo = set(states), list(states)
        while todo:
            for x in nfa.free[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(x for x in found if nfa.moves[x] or x in (start, final))

    numbers, todo, table = {closed([start]): 0}, [closed([start])], []
    for states in todo:
        row, targets = np.zeros(256, np.int64), {}
        for s in states:
            for chars, to in nfa.moves[s]:
                for c in chars:
                    targets.setdefault(c, set()).add(to)
        kinds = {}
        for c, to in targets.items():
            key = frozenset(to)
            if key not in kinds:
                new = closed(to | {start})
                if new not in numbers:
                    numbers[new] = len(numbers)
                    todo.append(new)
                kinds[key] = numbers[new]
            row[c] = kinds[key]
        table.append(row)
    step, accepts = np.array(table), np.array([final in states for states in todo])
    group = accepts.astype(np.int64)
    while True:  # states stay together while their next states do
        _, finer = np.unique(np.column_stack((group, group[step])), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    first = np.unique(group, return_index=True)[1]
    order = np.argsort(first)
    rank = np.empty_like(order)
    rank[order] = np.arange(order.size)
    small = rank[group[step[first[order]]]]
    return Automaton(small.astype(np.int32).ravel(), accepts[first[order]], (small == 0).all(axis=0))


def accepting_places(data: np.ndarray, machine: Automaton) -> np.ndarray:
    """Places in ``data`` where the automaton accepts, in no order.

    Lanes start after a resetting byte, about ``LANE`` bytes apart, and advance together.
    """
    cuts = np.concatenate(([0], np.flatnonzero(machine.resets[data]) + 1))
    starts = np.unique(cuts[np.searchsorted(cuts, np.arange(0, cuts[-1] + 1, LANE))])
    sizes = np.diff(starts, append=data.size)
    order = np.argsort(-sizes, kind="stable")
    at, sizes = starts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, int(sizes[0]) + 1 if sizes.size else 1), "right")
    state, found = np.zeros(at.size, np.int32), []
    for t, n in enumerate(active.tolist()):
        state = machine.step[(state[:n] << 8) | data[at[:n] + t]]
        hit = machine.accepts[state]
        if hit.any():
            found.append(at[:n][hit] + t)
    return np.concatenate(found) if found else np.empty(0, np.int64)


@functools.lru_cache(maxsize=4)
def _expressions(rules: Sequence[Rule]):
    return [(k, rule, re.compile(b"(?i:%s)(?P<tail>%s+)" % (rule.head.encode(), rule.tail.encode()) if rule.fold
                                 else b"%s(?P<tail>%s+)" % (rule.head.encode(), rule.tail.encode())))
            for k, rule in enumerate(rules)]


def find_secrets(texts: Sequence[str | None], rules: Sequence[Rule] = RULES) -> list[list[tuple[str, int, int]]]:
    """For each text its secrets as (rule, start, end) in code points, by start, then in the rules' order.

    Of each rule, matches are taken from the left without overlap; one whose tail is too
    short is dropped, but what it covers is spent.
    """
    raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    machine = compile_rules(rules)
    out: list[list[tuple[str, int, int]]] = [[] for _ in raw]
    places = accepting_places(data, machine)
    if not places.size:
        return out
    cuts = np.concatenate(([0], np.flatnonzero(machine.resets[data]) + 1))
    ends = np.cumsum([len(x) + 1 for x in raw])
    spans: dict[int, list[tuple[int, int, str, int]]] = {}
    for piece in np.unique(np.searchsorted(cuts, places, "right")).tolist():
        low, high = int(cuts[piece - 1]), int(cuts[piece]) - 1
        doc = int(np.searchsorted(ends, low, "right"))
        base = low - int(ends[doc]) + len(raw[doc]) + 1
        part = raw[doc][base:base + high - low]
        for k, rule, expression in _expressions(rules):
            for match in expression.finditer(part):
                if len(match["tail"]) >= rule.least:
                    spans.setdefault(doc, []).append((base + match.start(), k, rule.name, base + match.end()))
    for doc, found in spans.items():
        letters = np.cumsum((np.frombuffer(raw[doc], np.uint8) & 0xC0) != 0x80)
        for start, _, name, end in sorted(found):
            out[doc].append((name, int(letters[start]) - 1, int(letters[end - 1])))
    return out


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan every whole text: ``id`` and ``secrets``, an array of (kind, start, end), one row per input row.

    Offsets count code points, the end exclusive.  Null counts as empty; texts without
    secrets have an empty array.  Spans of different rules may overlap.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = find_secrets(batch.column(1).to_pylist(), rules)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[dict(zip(("kind", "start", "end"), x)) for x in row] for row in found], kind)],
                ["id", "secrets"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, secrets array<struct<kind:string,start:long,end:long>>")
