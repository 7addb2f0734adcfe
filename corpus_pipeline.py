"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes (spark, docs, folder) and returns the documents that go on, with the
columns it was given, whatever they are called; the last one returns token ids.  ``folder``
holds the label table that the toxicity and mixing stages use.  Each stage first gives the session
the library's recommended settings: with Spark's own, up to 10,000 whole texts go to a Python
worker at once, and its memory grows with their length.

Decisions on copies and shares are made by ``doc_id``.  Documents without one cannot be named by
any group, so they go on once.  Rows that share an id go on or leave together, but for
rows with the same text, of which one goes on from the exact stage.  An empty table gives an empty one.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, exact_dedup, mixing, queries, toxicity, weighted_minhash
from tessera.session import apply_recommended_conf, work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """The stage in a session with the recommended settings, which still hold when its result is written."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        apply_recommended_conf(spark)
        return stage(spark, docs, folder)
    return run_stage


def _new_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not use yet."""
    while name.lower() in {column.lower() for column in docs.columns}:
        name += "_"
    return name


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is among the kept ones of ``kept``, and those without an id."""
    ids = kept.where("kept").select(F.col("id").alias("doc_id"))
    return (docs.join(ids, "doc_id", "left_semi").select(*docs.columns)
            .unionByName(docs.where("doc_id is null")))


@_in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    score = _new_name(docs, "toxicity")
    scores = toxicity.score_rows(docs, queries.fit_toxicity(spark, folder), score_col=score)
    return scores.where(F.col(score) < 0.5).drop(score)


@_in_small_batches
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal apart from white space."""
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))
    return _only(docs, exact_dedup.exact_duplicates(docs))


@_in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _only(docs, weighted_minhash.near_duplicates(docs))


@_in_small_batches
def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, so that sources meet their target weights."""
    rows = docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(mixing.WORD))
                       .cast("long").alias("words"))
    mixed = mixing.mix_sources(queries.with_quality(spark, folder, rows), quality_col="sampling_weight")
    copies, copy = _new_name(docs, "mix_copies"), _new_name(docs, "mix_copy")
    taken = mixed.where("copies > 0").groupBy(F.col("id").alias("doc_id")).agg(F.max("copies").alias(copies))
    return (docs.join(taken, "doc_id").withColumn(copy, F.explode(F.sequence(F.lit(1), copies)))
            .select(*docs.columns).unionByName(docs.where("doc_id is null")))


@_in_small_batches
def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    encoded = bpe.encode(docs, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_by_source),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
