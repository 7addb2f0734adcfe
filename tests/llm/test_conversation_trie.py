"""The conversation trie against a plain dictionary of prefixes; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from tessera.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, id long, words int, part string, depth int"


def brute(conversations):
    """conversations: {conv_id: [(role, text), ...]} in order."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len((node[-1][1] if node else "").split())
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below)
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                 leaves[node], saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return out


def table(spark, conversations):
    rows = [(c, None if d == 0 and c % 3 == 0 else d, *t, 7, 7, "x", 7) for c, turns in conversations.items()
            for d, t in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_trie_equals_a_dictionary_of_prefixes(spark):
    rng = random.Random(1)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "a b", "b  c\nd", "é x"]))
    conversations = {c: [turn() for _ in range(rng.randint(0, 6))] for c in range(-5, 300)}
    conversations |= {c: [("user", "same opening"), ("assistant", "same answer")] for c in range(9000, 9400)}
    conversations[400] = [("user", f"turn {i % 3}") for i in range(700)]
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    for walked in (conversation_trie.WALKED, 200):
        got = conversation_trie.prefix_trie(table(spark, conversations), ids, walked=walked)
        assert [tuple(r) for r in got.collect() if r.depth == 0] == [x for x in brute(conversations) if x[1] == 0]
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, brute(conversations)))


def test_nulls_and_no_conversations(spark):
    rows = [(1, 0, None, None, 7, 7, "x", 7), (2, 0, "", "", 7, 7, "x", 7), (None, 0, "user", "lost", 7, 7, "x", 7)]
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r)[:7] for r in got} == {(1, 0, None, 2, 1, 1, 0), (1, 1, 1, 2, 0, 1, 0)}
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
