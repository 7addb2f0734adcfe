"""Language identification on made-up languages, each with its own syllables."""

import random

from tessera.llm import language_id

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "er"], "cc": ["éà", "ção", "nh", "os"]}


def text(rng, label, words):
    return " ".join("".join(rng.choices(SYLLABLES[label], k=3)) for _ in range(words))


def test_held_out_texts_are_recognised(spark, documents):
    rng = random.Random(1)
    labels = [rng.choice("abc") * 2 for _ in range(500)]
    labelled = spark.createDataFrame([(i, text(rng, x, 60), x, 7) for i, x in enumerate(labels)] +
                                     [(None, "x", "aa", 7), (1, None, "bb", 7), (2, "x", None, 7)],
                                     "doc_id long, text string, lang string, label int")
    model = language_id.fit(labelled)
    assert model.labels == ["aa", "bb", "cc"]
    texts = {i: text(rng, labels[i], 1 + i * i) for i in range(60)}
    odd = {100: None, 101: "", 102: " 12 %\n", 103: text(rng, "bb", 50_000), 104: "12345 " * 5000 + text(rng, "aa", 9)}
    got = {r.id: r for r in language_id.identify(documents(texts | odd), model).collect()}
    assert sum(got[i].lang_pred == labels[i] for i in texts) >= 58
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in odd] == ["und", "und", "und", "bb", "aa"]
    assert language_id.identify(documents([]), model).count() == 0


def test_windows_cover_the_whole_text():
    for size in (0, 1, 255, 256, 257, 1000, 5000):
        seen = {i for s in language_id._starts(size) for i in range(s, s + language_id.PLACES)}
        assert seen >= set(range(size - language_id.WIDEST + 1))
