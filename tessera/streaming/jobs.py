"""Structured Streaming jobs.

Both jobs keep a checkpoint, so a stopped query resumes where it left off,
and a micro-batch replayed after a failure does not change the result.

* Running word counts: new lines are de-duplicated by (path, line_no)
  against every line seen before (streaming state), tokenised, and counted
  in a streaming aggregation.  Its state is the table of counts: it holds one
  row per word, is committed with each micro-batch, and can be read at any time,
  also while the stream runs, at a cost that does not grow with the batches behind it.
* Continuous image ingest: each micro-batch decodes the newest version of
  every path it holds and appends it to the image table's log; the table is
  the newest logged version per path (see ``tessera.plans.image_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera import schema
from tessera.operators.words import tokens
from tessera.plans import image_table


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming (word, count) over lines de-duplicated by (path, line_no)."""
    distinct = lines.dropDuplicates(["path", "line_no"])
    words = distinct.select(F.explode(tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _reader(spark: SparkSession, struct, name_glob: str | None, max_files: int | None):
    reader = spark.readStream.schema(struct)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader


def start_word_count_stream(spark: SparkSession, source: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True, name_glob: str | None = None
                            ) -> StreamingQuery:
    """Count words of Parquet text-line files arriving in folder ``source``.

    The counts live in the stream's state below ``checkpoint``; see ``read_word_counts``.
    ``name_glob`` restricts the files picked up to matching names.
    """
    reader = _reader(spark, schema.TEXT_LINES, name_glob, max_files_per_trigger)
    writer = (running_word_counts(reader.parquet(source)).writeStream.outputMode("update").format("noop")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_word_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current (word, count) of the stream with this checkpoint, as of its last committed batch.

    The stream must have finished a batch.
    """
    aggregation = (spark.read.format("state-metadata").load(checkpoint)
                   .where("operatorName = 'stateStoreSave'").select("operatorId").first())
    if aggregation is None:
        raise ValueError(f"no word counts have been committed below {checkpoint}")
    state = spark.read.format("statestore").option("operatorId", aggregation.operatorId).load(checkpoint)
    return state.select("key.word", "value.count")


def start_image_ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True, name_glob: str | None = None
                              ) -> StreamingQuery:
    """Decode landing-file rows (Parquet files in folder ``source``) into the image table."""
    files = _reader(spark, schema.BINARY_FILES, name_glob, max_files_per_trigger).parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        image_table.append_versions(batch, table)

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
