"""Table schemas and schema checks.

Jobs check column names and types before they read any row, so a wrong
input fails fast on the driver instead of deep inside a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

IMAGE = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

RASTER = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

BUNDLE_HEADER = T.StructType([
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("bands", T.IntegerType()),
    T.StructField("color_space", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

# Float image bundle: one entry per image, a header and an RGB/luminance raster.
FLOAT_BUNDLE = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("header", BUNDLE_HEADER),
    T.StructField("raster", RASTER),
])

# Decoded images in Spark's image-source layout.
IMAGE_FRAMES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("image", IMAGE),
])

# Files as a binary-file scan lists them.
BINARY_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

TEXT_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

PGM_TEXTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
])

# Decoded landing files keyed by path: 8-bit BGR, mode 16.
IMAGE_TABLE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

# Dense matrix stored one row per matrix row.
MATRIX = T.StructType([
    T.StructField("row", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


class SchemaMismatch(ValueError):
    """A table's columns or types differ from what a job expects."""


def _strip(dt: T.DataType) -> T.DataType:
    """A type with every nullability flag set, so only names and types compare."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip(dt.keyType), _strip(dt.valueType), True)
    return dt


def check_schema(df: DataFrame, expected: T.StructType, name: str = "input") -> DataFrame:
    """Return ``df`` restricted to ``expected``'s columns, or raise SchemaMismatch.

    Every expected column must exist with the same type, nested fields
    included; extra columns are ignored.  Only metadata is read.
    """
    fields = {f.name: f for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        have = fields.get(f.name)
        if have is None:
            problems.append(f"missing column {f.name}")
        elif _strip(have.dataType) != _strip(f.dataType):
            problems.append(f"column {f.name} is {have.dataType.simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])
