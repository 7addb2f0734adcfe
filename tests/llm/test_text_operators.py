"""Tokenising, secret scan, toxicity and mixing on small made-up inputs."""

import os
import random
import re

import numpy as np
import pytest

from tessera.llm import bpe, mixing, secret_scan, token_shards, toxicity
from tessera.llm.text import BASE

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
ODD = [None, "", " ", "it's  two\n\n spaces", "é🎉 12ab", "x" * 70_000, "word " * 20_000]


def test_encoding_equals_the_library_and_decodes(documents):
    import tiktoken

    library = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=bpe.load_ranks(RANKS), special_tokens={})
    got = {r.id: r for r in bpe.decode(bpe.encode(documents(enumerate(ODD)), RANKS), RANKS).collect()}
    for i, text in enumerate(ODD):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")


def test_pieces_are_those_of_the_pattern():
    rng = random.Random(2)
    whole = bpe.regex.compile(bpe.PATTERN)
    ascii_ = [chr(i) for i in range(128)] + ["'s", "'re", "'ll", "  ", "\n\n", " a", "bc", "12"] * 6
    for letters in (ascii_, ascii_ + ["é", "\x85", "\xa0", "\u2028", "٣", "字", "🎉", "\u0301"] * 4):
        for _ in range(2000):
            text, pieces = "".join(rng.choices(letters, k=30)), []
            bpe.Pieces(lambda piece: pieces.append(piece) or [0]).encode_text(text)
            assert pieces == list(dict.fromkeys(whole.findall(text)))


def test_stitched_chunks_have_the_boundaries_of_the_whole():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices(["'s", "'re", " ", "  ", "\n", "a", "é", "1", "!", "'", "x" * 9], k=40))
        size, overlap = rng.randint(5, 20), rng.randint(0, 12)
        parts = [bpe.boundaries(text[i:i + size + overlap], i) for i in range(0, max(len(text) - overlap, 1), size)]
        assert bpe.stitch(text, parts, size, overlap).tolist() == bpe.boundaries(text).tolist()


def test_shards_read_back_whole_and_by_document(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, out, at = Tokenizer.from_file(path), str(tmp_path / "shards"), 0
    token_shards.write_shards(documents(enumerate(ODD)), out, path)
    got = {r.id: r for r in token_shards.read_shards(spark, out).collect()}
    blocks = {i: (b.asDict(), k) for b in spark.read.parquet(out).collect()
              for k, i in enumerate(np.frombuffer(b.doc_ids, "<i8").tolist())}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids == token_shards.read_document(*blocks[i]).tolist()
        assert token_shards.read_document(*blocks[i], 5, 9_007).tolist() == ids[5:9_007]
        assert (got[i].start, got[i].n_ids) == (at, len(ids))
        at += len(ids)


def test_repeated_rows_come_back_once_each(spark, documents, tmp_path):
    out, text = str(tmp_path / "shards"), "one two three " * 90_000
    token_shards.write_shards(documents([(1, text), (1, text), (None, "x"), (0, "a")]), out, os.path.join(FOLDER, "byte_bpe_50k.json"))
    got = token_shards.read_shards(spark, out).orderBy("start").collect()
    assert [(r.id, r.start) for r in got] == [(0, 0), (1, 2), (1, 2 + got[1].n_ids)]
    empty = str(tmp_path / "empty")
    token_shards.write_shards(documents([]), empty, os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert token_shards.read_shards(spark, empty).count() == 0


def test_parts_of_documents_are_read_from_rules_within_rules():
    ids = np.array(([5, 6, 7, 5, 6, 8] * 700 + [2]) * 3, "<u4")
    grammar = token_shards.compress(ids, 50)
    assert len(grammar.rules) > 2 and grammar.expand(grammar.body).tolist() == ids.tolist()
    starts = np.concatenate(([0], np.flatnonzero(grammar.body == 2) + 1))
    block = {"base": 50, "rules": grammar.rules.astype("<u4").tobytes(), "body": grammar.body.astype("<u4").tobytes(),
             "rule_sizes": grammar.sizes().astype("<i8").tobytes(), "doc_starts": starts.astype("<i8").tobytes()}
    for start, stop in ((0, None), (0, 1), (3, 3), (17, 4000), (4190, 9999), (4201, None)):
        assert token_shards.read_document(block, 1, start, stop).tolist() == ids[4201:8402][start:stop].tolist()


def test_ends_of_documents_hide_no_frequent_pair():
    slot = lambda left, right: (left << 32 | right) * BASE % 2 ** 64 >> 64 - token_shards.SLOT_BITS
    last = next(i for i in range(50, 1 << 20) if slot(i, 2) == slot(5, 6))
    ids = np.array([5, 6, 7] * 100 + [last, 2], "<u4")
    grammar = token_shards.compress(ids, 1 << 20, passes=1)
    assert [5, 6] in grammar.rules.tolist() and grammar.expand(grammar.body).tolist() == ids.tolist()


def test_secrets_match_plain_expressions():
    # Made-up credentials.
    rng = random.Random(2)
    parts = ["token", "SECRET", "api_key", " ", "=", ":", '"', "AKIA", "A9", "abc", "0f" * 5, "deadbeef", "\n", ",", "é", "x" * 7]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)] + [None, "f" * 100_000]
    plain = [("assign", r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 12),
             ("access", "AKIA([A-Z0-9]+)", 14), ("hex", "([0-9a-f]+)", 16)]
    for text, found in zip(texts, secret_scan.find_secrets(texts)):
        expected = sorted((m.start(), k, name, m.end()) for k, (name, pattern, least) in enumerate(plain)
                          for m in re.finditer(pattern, text or "") if len(m[1]) >= least)
        assert [x for x in found if x[0] in ("assign", "access", "hex")] == [(n, a, b) for a, _, n, b in expected]


def test_toxicity_finds_misspelt_insults():
    rng = random.Random(3)
    # Made-up words stand for insults.
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    text = lambda *more: " ".join(rng.sample(words, 60) + list(more) + rng.sample(words, 60))
    model = toxicity.train([text() for _ in range(500)] + [text(rng.choice(["wuxzot", "krimplo"])) for _ in range(250)],
                           [0] * 500 + [1] * 250)
    assert np.mean([toxicity.score_text(text(w), model) >= 0.5 for w in ["wuxzott", "krimploo"] * 10]) > 0.8
    assert np.mean([toxicity.score_text(text(), model) >= 0.5 for _ in range(40)]) < 0.1
    assert 0 <= toxicity.score_text(None, model) == toxicity.score_text(" ", model) < 0.5


def test_mix_meets_targets(spark):
    rows = [(i, "abc"[i % 7 % 3], 10 + i % 50, None if i % 5 else 2.0) for i in range(6000)]
    rows += [(9000, None, 5, 1.0), (9001, "a", None, float("nan")), (9002, "d", 0, -1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int, quality double")
    mixed = mixing.mix_sources(docs, quality_col="quality").toPandas()
    assert len(mixed) == len(rows) and (mixed.taken <= 2 * mixed["size"]).all()
    by = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), total=("size", "sum"))
    assert (abs(by.taken - by.target) <= 1.5).all() and (by.target <= 2 * by.total + 1e-6).all()
    assert by.target.sum() == pytest.approx(1.5 * by.total.sum())
    assert mixing.mix_sources(docs.limit(0), quality_col="quality").count() == 0
