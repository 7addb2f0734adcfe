"""The image table kept up to date from landing files by path.

The table is stored as a log of decoded versions: each load appends the
current versions it saw (decodable or not) under ``<table>/log``.  The
table's content is, per path, the newest logged version, kept when it
decoded.  Because the newest version wins and a logged row is never
changed, a late older version cannot replace a newer one, an exact repeat
changes nothing, and a load that is retried after a failure (possibly
appending the same rows twice) gives the same table.  A failed load leaves
the table as it was: readers only see committed files.

Compaction bounds the log.  It writes the newest versions beside it and then publishes, in
one step, that these stand for the log files it has read.  Loads go on meanwhile: files
that it has not read stay part of the log.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schema
from tessera.sources import files as landing
from tessera.sources import manifest

LOG = "log"
COMPACTED = "compacted"

_LOG_COLUMNS = ["path", "modification_time", "height", "width", "nChannels", "mode", "data", "error"]


def newest_versions(versions: DataFrame) -> DataFrame:
    """Per path, the version with the latest modification_time (all log columns)."""
    rest = [c for c in _LOG_COLUMNS if c not in ("path", "modification_time")]
    return landing.current_versions(versions.select(*_LOG_COLUMNS), *rest)


def append_versions(files: DataFrame, table: str) -> None:
    """Decode the newest version of every path in ``files`` and append it to the table log.

    Rows of ``files`` are reduced to one per path before decoding, so a
    rewritten file is decoded once per load.
    """
    files = schema.check_schema(files, schema.BINARY_FILES, "landing files")
    decoded = landing.decode_current(files)
    decoded.select(*_LOG_COLUMNS).write.mode("append").parquet(f"{table}/{LOG}")


def append_all_versions(files: DataFrame, table: str) -> None:
    """Decode every distinct version of every path and append it to the table log."""
    files = schema.check_schema(files, schema.BINARY_FILES, "landing files")
    versions = files.groupBy("path", "modification_time").agg(F.max("content").alias("content"))
    landing.decode_rows(versions).select(*_LOG_COLUMNS).write.mode("append").parquet(f"{table}/{LOG}")


def _log_files(log: DataFrame) -> list[str]:
    return sorted(map(unquote, log.inputFiles()))


def _entries(spark: SparkSession, state: manifest.State, log: DataFrame) -> DataFrame:
    """The compacted entries, and those of the log files that came after them."""
    if not state.version:
        return log
    late = sorted(set(_log_files(log)) - set(state.parts["replaced"]))
    entries = spark.read.schema(log.schema).parquet(*state.parts[COMPACTED])
    return entries.unionByName(spark.read.schema(log.schema).parquet(*late)) if late else entries


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """Every logged version that no compaction has dropped."""
    state = manifest.current(spark, table)
    return _entries(spark, state, spark.read.parquet(f"{table}/{LOG}"))


def read_image_table(spark: SparkSession, table: str) -> DataFrame:
    """The table: one row per path whose newest version decodes, in the image-table layout."""
    newest = newest_versions(read_log(spark, table))
    return landing.image_table(newest)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Paths whose newest version did not decode: path, modification_time, reason."""
    return landing.quarantine_table(newest_versions(read_log(spark, table)))


def upsert_image_files(files: DataFrame, table: str) -> None:
    """Merge newer and rewritten landing files into the table by path, newest version winning."""
    append_versions(files, table)


def compact(spark: SparkSession, table: str) -> None:
    """Replace the log by its newest versions only, undecodable ones included.

    Versions that are loaded meanwhile are kept.  If compaction fails, the log stays as it was;
    compacting again changes nothing.  Replaced files stay on disk for readers that still use
    them; ``replaced_files`` names them.
    """
    state = manifest.current(spark, table)
    log = spark.read.parquet(f"{table}/{LOG}")
    output = f"{table}/{COMPACTED}/{uuid.uuid4().hex}"
    newest_versions(_entries(spark, state, log)).write.mode("errorifexists").parquet(output)
    manifest.publish(spark, table, {COMPACTED: [output], "replaced": _log_files(log)}, state)


def replaced_files(spark: SparkSession, table: str) -> list[str]:
    """Log files that compaction has replaced, and that may be deleted once no reader uses them."""
    return manifest.current(spark, table).parts.get("replaced", [])


def build_and_merge(files: DataFrame, table: str, cutoff) -> DataFrame:
    """Build the table from files modified before ``cutoff``, then merge the later ones.

    Returns the table after the merge.
    """
    ts = F.col("modification_time")
    cut = F.lit(cutoff).cast("timestamp")
    append_versions(files.where(ts < cut), table)
    upsert_image_files(files.where(ts >= cut), table)
    return read_image_table(files.sparkSession, table)
