"""Which files a table consists of now, changed in one step.

A table that is rewritten while others read it keeps its data in folders that never change,
and a manifest that names the current ones.  Publishing appends one small file to the manifest,
so readers see either the old state or the new one, and a failure before that step changes
nothing.  States are numbered; one writer at a time may publish, and a writer whose state is
outdated is refused.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FOLDER = "manifest"
_SCHEMA = "version long, part string, path string"


@dataclass
class State:
    """``parts`` maps each part's name to its paths; version 0 is a table that was never published."""

    version: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A Parquet table, or None if nothing lies at ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current(spark: SparkSession, table: str) -> State:
    """The state published last."""
    entries = read_if_present(spark, f"{table}/{FOLDER}", _SCHEMA)
    newest = entries.agg(F.max("version")).first()[0] if entries is not None else None
    state = State(newest or 0)
    if newest:
        for row in entries.where(F.col("version") == newest).orderBy("part", "path").toLocalIterator():
            state.parts.setdefault(row.part, []).append(row.path)
    return state


def publish(spark: SparkSession, table: str, parts: dict[str, list[str]], after: State) -> None:
    """Replace the state ``after`` by ``parts``; fail if another state was published since it was read."""
    if current(spark, table).version != after.version:
        raise RuntimeError(f"{table} was changed by another writer; run the update again")
    rows = [(after.version + 1, part, path) for part, paths in parts.items() for path in paths]
    spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/{FOLDER}")
