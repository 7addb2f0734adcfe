"""Every stage of the corpus pipeline on small made-up documents, with odd rows and clashing columns."""

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, toxicity double, mix_copies int, Mix_Copy int, kept boolean, id long"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def spark(spark):
    """A session of its own, since the stages change settings."""
    return spark.newSession()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    # A made-up word stands for an insult.
    rows = [(i, f"{prose(rng, i % 40)} {'wuxzot' if i % 3 == 0 else ''} {prose(rng, 40)}") for i in range(900)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0), i % 2) for i in range(900)], "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_decide_on_all_rows(spark, folder):
    rng = random.Random(2)
    long = prose(rng, 300)
    texts = [(1, long), (1, long), (2, long.replace(" ", "\n")), (3, long + " more"), (4, prose(rng, 50)), (4, prose(rng, 50)),
             (5, f"{prose(rng, 20)} wuxzot {prose(rng, 20)}"), (None, prose(rng, 30)), (6, None), (7, "")]
    docs = spark.createDataFrame([(i, t, None if i == 4 else "ab"[(i or 0) % 2], 9.0, 9, 9, False, 9) for i, t in texts], COLUMNS)
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
        ids[name] = Counter(r.doc_id for r in docs.collect())
    assert ids["toxicity"] == Counter(i for i, _ in texts if i != 5)
    assert ids["exact dedup"] == Counter([1, 3, 4, 4, None, 7]) or ids["exact dedup"] == Counter([1, 3, 4, 4, None, 6])
    assert ids["near dedup"][1] + ids["near dedup"][3] == 1 and ids["near dedup"][4] == 2 and ids["near dedup"][None] == 1
    assert ids["source mix"][None] == 1 and set(ids["source mix"]) <= set(ids["near dedup"])
    assert ids["byte-level BPE"] == ids["source mix"]


def test_stages_take_empty_tables(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_texts_reach_python_in_small_batches(spark):
    """Ten thousand long texts at a time would not fit in a worker's memory."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([batch.num_rows], pa.int64())})

    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    docs = spark.range(0, 6000, 1, 1).selectExpr("id AS doc_id", "'a b' AS text")
    encoded = corpus_pipeline.encode_documents(spark, docs, "")
    rows = [r.rows for r in encoded.mapInArrow(sizes, "rows long").collect()]
    assert sum(rows) == 6000 and max(rows) <= 4096
