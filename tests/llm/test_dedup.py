"""Duplicate finders against plain definitions on small made-up texts."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tessera.llm import bucket_links, components, exact_dedup, line_dedup, suffix_dedup, vector_dedup, weighted_minhash


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (5, "one"), (None, "one"), (6, "é" * 200_000)]


@pytest.mark.parametrize("find", [exact_dedup.exact_duplicates, weighted_minhash.near_duplicates,
                                  line_dedup.duplicate_lines, suffix_dedup.repeated_passages])
def test_odd_and_empty_tables(documents, find):
    assert find(documents([])).count() == 0
    ids = {r.id for r in find(documents(ODD)).collect()}
    assert None not in ids and ids <= {1, 2, 3, 4, 5, 6}


def test_exact_copies_differ_in_white_space_only(documents):
    got = exact_dedup.exact_duplicates(documents({1: "a b", 2: "a  b", 3: "ab", 4: "ba", 5: None, 6: " "}))
    assert rows(got, "id", "keep_id", "group_size", "kept") == {
        (1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True)}


def test_near_copies_join_and_others_stay(documents):
    base = prose(1, 300).split()
    texts = {10 + i: " ".join(base[:30 * i] + ["edit"] + base[30 * i + 1:]) for i in range(1, 8)}
    texts |= {1: " ".join(base), 2: " ".join(base), 3: prose(2, 300), 4: " ".join(base[:150]) + prose(3, 150)}
    got = weighted_minhash.near_duplicates(documents(texts))
    assert rows(got, "id", "group_id") == {(i, 1 if i < 3 or i > 10 else i) for i in texts}
    assert got.where("kept").count() == 3


def test_signature_agreement_estimates_weighted_similarity():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 2 ** 63, 60).astype(np.uint64)
    a, b = rng.uniform(0.2, 6, 60), rng.uniform(0.2, 6, 60)
    same = weighted_minhash.signature(items, a, 4000) == weighted_minhash.signature(items, b, 4000)
    assert abs(same.mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_shared_passage_is_found_with_its_borders(documents):
    shared = prose(5, 60)
    got = suffix_dedup.repeated_passages(documents({
        1: f"{prose(6, 40)} {shared} {prose(7, 40)}", 2: f"{prose(8, 10)}\n{shared}", 3: prose(9, 300),
        4: f"{shared[:200]} {prose(10, 90)}"}))
    assert rows(got, "id", "start", "end", "other_id") == {(1, 40, 100, 2), (2, 10, 70, 1)}


def test_passage_before_a_common_phrase_is_found(documents):
    phrase = prose(20, 35)
    texts = {i: f"{prose(100 + i, 30)} {phrase} {prose(900 + i, 30)}" for i in range(300)}
    for i in range(20):
        shared = f"{prose(2000 + i, 17)} {phrase}"
        texts |= {1000 + 2 * i + j: f"{prose(3000 + 2 * i + j, 30)} {shared} {prose(4000 + 2 * i + j, 30)}" for j in (0, 1)}
    got = suffix_dedup.repeated_passages(documents(texts))
    assert rows(got, "id", "start", "end", "other_id") == {(i, 30, 82, i ^ 1) for i in range(1000, 1040)}


def test_only_one_copy_of_a_common_passage_is_first(documents):
    shared = prose(21, 60)
    got = suffix_dedup.repeated_passages(documents({
        i: f"{prose(5000 + i, 30)} {shared} {prose(6000 + i, 30)}" for i in range(300)}))
    assert rows(got, "id", "start", "end", "first") == {(i, 30, 90, i == 0) for i in range(300)}


def windows_in_others(texts, width):
    """Passages by definition: every window of every document is looked up among those of all others."""
    homes = {}
    for i, text in texts.items():
        words = (text or "").split()
        for at in range(len(words) - width + 1):
            homes.setdefault(tuple(words[at:at + width]), set()).add(i)
    found = set()
    for i, text in texts.items():
        words, open_ = (text or "").split(), None
        for at in range(len(words) - width + 1):
            others = homes[tuple(words[at:at + width])] - {i}
            if others and open_ and at <= open_[1]:
                open_ = (open_[0], at + width, min(open_[2], *others))
            elif others:
                found.add((i, *open_)) if open_ else None
                open_ = (at, at + width, min(others))
        found.add((i, *open_)) if open_ else None
    return found


@pytest.mark.parametrize("crowd", [0, 60, 50_000])
def test_passages_match_all_windows_compared(documents, crowd):
    rng = random.Random(31)
    stock = [prose(7000 + i, rng.choice([9, 20, 45, 50, 51, 70, 120])) for i in range(25)] + ["so " * 60, "a b " * 40]
    texts = {i: " ".join(rng.choice(stock) if rng.random() < 0.6 else prose(rng.random(), rng.randint(1, 40))
                         for _ in range(rng.randint(0, 8))) for i in range(-3, 150)}
    texts |= {200: None, 201: "", 202: stock[6], 203: stock[6] + " end", 204: "so " * 3000}
    got = suffix_dedup.repeated_passages(documents(texts), crowd=crowd)
    want = windows_in_others(texts, 50)
    assert len(want) > 100 and rows(got, "id", "start", "end", "other_id") == want


def test_similar_lines_keep_the_first(documents):
    line = prose(11, 20)
    got = line_dedup.duplicate_lines(documents({1: f"other line\n{line}", 2: f"{line}!\n\nshort", 3: "short"}))
    assert rows(got.where("kept"), "id", "line_no") == {(1, 0), (1, 1), (2, 2)}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (60, 60), (None, 3)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(chain).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal((30, 16))
    x = np.concatenate([centre + rng.standard_normal(centre.shape) * s for s in (0, 0.1, 0.25, 0.3)] + [centre[:1]] * 3)
    table = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    got = {r.id: r for r in vector_dedup.near_vectors(
        spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905)) and len(got) == len(table)


def template_family(units, fresh, pairs, common, own):
    """Pairs of copies of one template that are over 0.8 similar to their twin and about 0.75 to all others."""
    rng = random.Random(12)

    def edit(text, n):
        text = list(text)
        for at in rng.sample(range(len(text)), n):
            text[at] = fresh(rng)
        return text

    return [edit(middle, own) for middle in [edit(units, common) for _ in range(pairs)] for _ in range(2)]


def joined_twins(found, pairs):
    group = {r.id: r.group_id for r in found.collect()}
    return sum(group[2 * i] == group[2 * i + 1] for i in range(pairs)), len(set(group.values()))


def test_near_twins_within_a_template_family_join(documents):
    family = template_family(prose(12, 1600).split(), lambda rng: prose(rng.random(), 1), 200, 10, 16)
    texts = {i: " ".join(words) for i, words in enumerate(family)}
    assert joined_twins(weighted_minhash.near_duplicates(documents(texts)), 200) == (200, 200)


def test_texts_compared_together_are_judged_like_pairs_of_sets():
    rng = random.Random(4)
    texts = ["", "short", "x" * 300_000]
    for _ in range(300):
        text = list(rng.choice(texts[3:] or ["abcdefgh" * 9]))
        for at in rng.sample(range(len(text)), rng.randint(0, 4)):
            text[at] = rng.choice("abcdefgh")
        texts.append("".join(text))
    sets = [{text[i:i + 6] for i in range(len(text) - 5)} for text in texts]
    left, right = np.array([(i, j) for i in range(0, len(texts), 3) for j in range(len(texts))]).T
    bags, size = bucket_links._bags(texts, lambda found: line_dedup.character_runs(found, 6))
    assert size.tolist() == [len(x) for x in sets]
    expected = [bool(sets[i] & sets[j]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
                for i, j in zip(left, right)]
    assert 0 < sum(expected) < len(expected)
    assert bucket_links._similar(bags, size, left, right, 0.8).tolist() == expected


def test_texts_stay_in_their_tasks_until_they_share_a_bucket(spark, documents, monkeypatch):
    plans, similar_groups = [], weighted_minhash.similar_groups

    def watched(signed, texts_of, *others):
        def planned(ids):
            texts = texts_of(ids)
            plans.append(texts._jdf.queryExecution().executedPlan().toString())
            return texts
        return similar_groups(signed, planned, *others)

    monkeypatch.setattr(weighted_minhash, "similar_groups", watched)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        found = weighted_minhash.near_duplicates(documents({1: prose(1, 99), 2: prose(1, 99) + " end", 3: prose(2, 99)}))
        assert rows(found, "id", "group_id") == {(1, 1), (2, 1), (3, 3)}
    finally:
        spark.conf.set(name, before)
    assert plans and not any("Exchange hashpartitioning" in plan for plan in plans)


def test_lines_that_resemble_no_other_take_no_disk(spark, documents):
    rng = np.random.default_rng(3)
    texts = {i: "\n".join(rng.bytes(20).hex() for _ in range(1000)) for i in range(20)}
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def stored():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = stored()
    got = line_dedup.duplicate_lines(documents(texts))
    assert got.where("kept").count() == 20_000
    assert stored() - before < 20 * 20_000


def test_sketches_rule_out_pairs_but_no_similar_one(spark):
    rng = random.Random(8)
    base = prose(8, 30)
    texts = [base, "aaaaaaaa", "aaaaaaaaa", "abcde"]
    texts += ["".join(rng.choice("xyz") if rng.random() < rate else x for x in base) for rate in (0.01, 0.02, 0.03, 0.2, 0.5) for _ in range(8)]
    runs = lambda found: line_dedup.character_runs(found, 6)
    bags = [set(runs([text])[0].tolist()) for text in texts]
    pairs = [(i, j) for j in range(len(texts)) for i in range(j)]
    similar = {(i, j) for i, j in pairs if len(bags[i] & bags[j]) >= 0.8 * max(len(bags[i] | bags[j]), 1)}
    found = rows(bucket_links._may_link(spark.createDataFrame(pairs, "a long, b long"),
                                        spark.createDataFrame(list(enumerate(texts)), "id long, text string"), runs, 0.8), "a", "b")
    assert similar and similar <= found and len(found) < len(similar) + len(pairs) / 4


def test_similar_lines_within_a_template_family_join(documents):
    family = template_family(prose(13, 267), lambda rng: rng.choice("klmnopqrstuvwxyz"), 200, 8, 13)
    texts = {i: "".join(line) for i, line in enumerate(family)}
    assert joined_twins(line_dedup.duplicate_lines(documents(texts)), 200) == (200, 200)


def test_components_of_a_long_chain_and_of_their_own_result(spark):
    chain = spark.range(2000).selectExpr("id + 5 a", "id + 6 b")
    first = components.connected_components(chain)
    again = components.connected_components(first.selectExpr("id a", "component b").union(spark.sql("select 2005L, 7000L")))
    assert first.groupBy("component").count().collect() == [(5, 2001)]
    assert again.groupBy("component").count().collect() == [(5, 2002)]
    assert first._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 40
