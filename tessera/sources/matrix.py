"""Dense matrices stored as Parquet, one row per matrix row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schema


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """(row, col, value) cells → (row, values) with values in column order."""
    ordered = F.sort_array(F.collect_list(F.struct("col", "value")))
    return cells.groupBy("row").agg(ordered.alias("c")).select(
        F.col("row").cast("int").alias("row"), F.col("c.value").alias("values"))


def rows_to_cells(rows: DataFrame) -> DataFrame:
    """(row, values) → one (row, col, value) row per cell, col from 0."""
    return rows.select("row", F.posexplode("values").alias("col", "value")).select(
        F.col("row").cast("int").alias("row"), F.col("col").cast("int").alias("col"), "value")


def write_matrix(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a (row, values) matrix."""
    schema.check_schema(rows, schema.MATRIX, "matrix").write.mode(mode).parquet(path)


def read_matrix(spark: SparkSession, path: str, cells: bool = False) -> DataFrame:
    """Read a stored matrix; with ``cells`` one (row, col, value) row per cell."""
    rows = schema.check_schema(spark.read.parquet(path), schema.MATRIX, "matrix")
    return rows_to_cells(rows) if cells else rows
