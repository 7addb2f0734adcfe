"""Bundle validation, colour statistics, blur job and formatting."""

import datetime

import pytest

from tessera import schema
from tessera.operators import colour
from tessera.session import apply_recommended_conf
from tessera.sources import bundle as bundles

import brute

T0 = datetime.datetime(2026, 5, 1, tzinfo=datetime.timezone.utc)


def _entry(i, h, w, c, values, cs="RGB", source="cam", header_hw=None):
    hh, hw = header_hw or (h, w)
    raster = None if values is None else (h, w, c, values)
    return (i, (hw, hh, c, cs, source, T0), raster)


def _bundle(spark, rows):
    return spark.createDataFrame(rows, schema.FLOAT_BUNDLE)


def test_collection_mean_weighs_images_equally(spark):
    rows = [_entry(1, 2, 2, 3, [0.0] * 12), _entry(2, 4, 4, 3, [1.0] * 48, source=None)]
    got = colour.collection_channel_mean(_bundle(spark, rows)).first()
    assert (got.r, got.g, got.b, got.images) == (0.5, 0.5, 0.5, 2)
    by_source = {r.source: r.images for r in colour.channel_mean_by_source(_bundle(spark, rows)).collect()}
    assert by_source == {"cam": 1, None: 1}


def test_report_format(spark):
    rows = [_entry(1, 2, 2, 3, [128 / 255, 64 / 255, 2 / 255] * 4)]
    got = colour.image_channel_mean(_bundle(spark, rows)).select(
        colour.format_channel_mean("r", "g", "b", ",").alias("v")).first().v
    assert got == "Average pixel value: 0,501961 0,250980 0,007843"


def test_validation_statuses(spark):
    rows = [
        _entry(1, 2, 2, 3, [0.5] * 12),
        _entry(2, 2, 2, 3, None),
        _entry(3, 2, 2, 3, [0.5] * 12, header_hw=(2, 3)),
        _entry(4, 2, 2, 3, [0.5] * 11),
        _entry(5, 2, 2, 3, [0.5] * 11 + [float("nan")]),
        _entry(6, 2, 2, 3, [0.5] * 11 + [1.5]),
        _entry(7, 2, 2, 3, [0.5] * 12, cs="UNDEFINED"),
        _entry(8, 2, 2, 1, [0.5] * 4, cs="LUM"),
        _entry(9, 2, 2, 3, [0.5] * 12, cs=None),
    ]
    got = {r.image_id: r.status for r in bundles.validate_bundle(_bundle(spark, rows)).collect()}
    assert got == {1: "ok", 2: "no_raster", 3: "shape_mismatch", 4: "size_mismatch", 5: "bad_value",
                   6: "bad_value", 7: "unsupported_color_space", 8: "ok", 9: "unsupported_color_space"}


def test_schema_mismatch_fails_before_reading(spark):
    wrong = spark.createDataFrame([(1, "x")], "image_id bigint, header string")
    with pytest.raises(schema.SchemaMismatch):
        bundles.validate_bundle(wrong)


def test_bundles_are_read_image_by_image(spark, sf001, capsys):
    """A batch of large images would not fit in memory."""
    session = spark.newSession()
    apply_recommended_conf(session)
    bundles.read_bundle(session, f"{sf001}/float_bundle.parquet").explain("formatted")
    assert "Batched: false" in capsys.readouterr().out
