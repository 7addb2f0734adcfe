"""The operators applied to the tables of a data folder; each query takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, exact_dedup, language_id, line_dedup, mixing, secret_scan, suffix_dedup, token_shards, toxicity,
                         vector_dedup, weighted_minhash)
from tessera.session import work_dir

BASE_SECRETS = ("assign", "access", "hex")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that stand in more than one document, to cut or weigh down."""
    found = suffix_dedup.repeated_passages(_table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id").withColumnRenamed("other_id", "other_doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, and the one document of it that stays."""
    return weighted_minhash.near_duplicates(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def _held_out(id_: str, parts: int = 5, part: int = 0) -> Column:
    return F.crc32(F.col(id_).cast("string")) % parts == part


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.Model:
    """Train on the labelled documents outside the held-out fifth."""
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~_held_out("doc_id"))
    return toxicity.fit(_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a fifth of the labels is held out to judge the scores by."""
    scored = toxicity.score(_table(spark, folder, "documents"), fit_toxicity(spark, folder))
    return scored.select(F.col("id").alias("doc_id"), _held_out("id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def with_quality(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """Documents with a sampling weight: 2 where labelled good, 0.5 where labelled poor, else 1."""
    quality = (_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("label"))
               .select("doc_id", F.when(F.col("label") == 1, 2.0).when(F.col("label") == 0, 0.5)
                       .otherwise(1.0).alias("sampling_weight")))
    return docs.join(quality, "doc_id", "left")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document so that sources meet their target weights."""
    rows = _table(spark, folder, "documents").select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(mixing.WORD)).cast("long").alias("words"))
    return (mixing.mix_sources(with_quality(spark, folder, rows), size_col="words", quality_col="sampling_weight")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, white space aside, and the document that stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's number of near neighbours, and the group that they form."""
    return vector_dedup.near_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def token_shards_check(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as compressed token shards, and read back each one's place and checksum."""
    path = work_dir(spark, "token-shards")
    token_shards.write_shards(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return token_shards.read_shards(spark, path).select(
        F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def _joined(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in each document, with their places."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda x: x["kind"].isin(*BASE_SECRETS))
    return found.select(F.col("id").alias("doc_id"), *map(_count, BASE_SECRETS),
                        F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal and similar lines across documents, and the line of each group that stays."""
    return line_dedup.duplicate_lines(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out to judge the answers by."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit(docs.where(~_held_out("doc_id", 4, 2)))
    return language_id.identify(docs, model).select(
        F.col("id").alias("doc_id"), _held_out("id", 4, 2).alias("held_out"), "lang_pred", "score")
