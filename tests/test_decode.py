"""Decoding of landing files: PNG, binary and plain PGM, and what must not decode."""

import datetime
import os
import random

import pytest

from tessera import schema
from tessera.sources import codec
from tessera.sources import files as landing
from tessera.sources import pgm

from pngs import png


def _rgb(n, seed=1):
    rng = random.Random(seed)
    return bytes(rng.randrange(256) for _ in range(n))


@pytest.mark.parametrize("filters", [[0], [1], [2], [3], [4], [0, 1, 2, 3, 4]])
def test_png_filters_round_trip(filters):
    w, h = 7, 5
    pix = _rgb(w * h * 3)
    bgr = codec.decode_to_bgr(png(w, h, 2, pix, filters))
    assert bgr.shape == (h, w, 3)
    for i in range(w * h):
        assert tuple(bgr.reshape(-1, 3)[i]) == (pix[3 * i + 2], pix[3 * i + 1], pix[3 * i])


def test_grey_and_alpha():
    grey = codec.decode_to_bgr(png(1, 1, 0, bytes([7])))
    assert grey.reshape(-1).tolist() == [7, 7, 7]
    rgba = codec.decode_to_bgr(png(1, 1, 6, bytes([10, 20, 30, 40]), [4]))
    assert rgba.reshape(-1).tolist() == [30, 20, 10]


# Deliberately broken or unsupported contents, all made up for the test.
@pytest.mark.parametrize("content", [
    b"",
    b"this is a note, not an image",
    png(4, 4, 2, _rgb(48))[:-20],                       # truncated
    png(2, 2, 2, _rgb(12), interlace=1),                # interlaced
    png(2, 2, 3, _rgb(4)),                              # palette
    png(2, 2, 0, _rgb(8), depth=16),                    # 16-bit
    b"P2\n2 2\n15\n1 2 3 4\n",                          # maxval 15
    b"P2\n2 2\n255\n1 2 3\n",                           # too few samples
    b"P2\n2 2\n255\n1 2 3 4 5\n",                       # too many samples
    b"P5\n2 2\n255\n\x01\x02\x03",                      # short binary raster
    b"P3\n1 1\n255\n1 2 3\n",                           # wrong magic
])
def test_undecodable(content):
    with pytest.raises(codec.Undecodable):
        codec.decode_to_bgr(content)


def test_corrupt_checksum():
    # A made-up PNG with one byte flipped on purpose.
    good = bytearray(png(3, 3, 2, _rgb(27)))
    good[40] ^= 0xFF
    with pytest.raises(codec.Undecodable):
        codec.decode_to_bgr(bytes(good))


def test_pgm_formats():
    assert codec.decode_to_bgr(b"P2\n# comment\n2 1\n255\n1 2\n").reshape(-1).tolist() == [1, 1, 1, 2, 2, 2]
    assert codec.decode_to_bgr(b"P5 2 1 255\n\x09\xff").reshape(-1).tolist() == [9, 9, 9, 255, 255, 255]


def test_decode_current_versions(spark, tmp_out):
    # Made-up landing files: rewrites, an exact copy, junk and an empty file.
    t0 = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    t1 = t0 + datetime.timedelta(days=1)
    old = png(1, 1, 2, bytes([1, 2, 3]))
    new = png(1, 1, 2, bytes([4, 5, 6]))
    rows = [
        ("file:///l/a.png", t1, len(new), new), ("file:///l/a.png", t0, len(old), old),   # rewrite listed first
        ("file:///l/a.png", t1, len(new), new),                                           # exact copy
        ("file:///l/b.png", t0, len(old), old), ("file:///l/b.png", t1, 4, b"junk"),      # newest is junk
        ("file:///l/c.PNG", t0, 0, b""),
        ("file:///l/d.pgm", t0, 14, b"P2 1 1 255 200"),
    ]
    files = spark.createDataFrame(rows, schema.BINARY_FILES)
    out = tmp_out + "/images"
    landing.decode_image_files(files, out)
    got = {r.path: r for r in spark.read.parquet(out).collect()}
    assert set(got) == {"file:///l/a.png", "file:///l/d.pgm"}
    assert got["file:///l/a.png"].data == bytes([6, 5, 4]) and got["file:///l/a.png"].modification_time == t1.replace(tzinfo=None)
    assert got["file:///l/d.pgm"].data == bytes([200, 200, 200])
    assert (got["file:///l/a.png"].nChannels, got["file:///l/a.png"].mode) == (3, 16)
    quarantined = {r.path for r in spark.read.parquet(out + "_quarantine").collect()}
    assert quarantined == {"file:///l/b.png", "file:///l/c.PNG"}
    with pytest.raises(Exception):
        landing.decode_image_files(files, out)
    checks = {r.ext: (r.files, r.decodable) for r in landing.image_read_check(files).collect()}
    assert checks == {"png": (2, 1), "PNG": (1, 0), "pgm": (1, 1)}
    globbed = {r.path for r in landing.select_files_by_glob(files, "*.png").collect()}
    assert globbed == {"file:///l/a.png", "file:///l/b.png"}
    assert {r.path for r in landing.select_files_by_glob(files, "?.PNG").collect()} == {"file:///l/c.PNG"}


def test_plain_pgm_parsing(spark):
    # Made-up PGM texts, good and bad.
    texts = [
        ("a", "P2\n2 1\n255\n1 2\n"),
        ("b", "P2 # header comment\r\n2\t2 255\r\n# between rows\r\n0 255\r\n7  8\r\n"),
        ("c", "P2\n2 1\n100\n1 2\n"), ("d", "P2\n2 1\n255\n1\n"), ("e", "P2\n2 1\n255\n1 2 3\n"),
        ("f", "p2\n1 1\n255\n1\n"), ("g", ""), ("h", None), ("i", "P2\n1 1\n255\n256\n"),
        ("a", "P2\n2 1\n255\n1 2\n"),
    ]
    df = spark.createDataFrame(texts, schema.PGM_TEXTS)
    got = {r.path: r for r in pgm.pgm_images(df).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].height, got["a"].width, got["a"].data) == (1, 2, bytes([1, 2]))
    assert (got["b"].height, got["b"].width, got["b"].data) == (2, 2, bytes([0, 255, 7, 8]))
    reasons = {r.path: r.reason for r in pgm.parse_pgm(df.dropDuplicates(["path"])).collect()}
    assert reasons["c"] == "maxval is not 255" and reasons["h"] == "null text"
    assert reasons["d"] == reasons["e"] == "wrong number of samples"
    assert reasons["i"] == "sample out of range" and reasons["f"] == "bad magic"


def test_read_images_forces_bgr(spark, tmp_path):
    folder = tmp_path / "imgs"
    folder.mkdir()
    (folder / "rgb.png").write_bytes(png(1, 1, 2, bytes([10, 20, 30])))
    (folder / "grey.png").write_bytes(png(1, 1, 0, bytes([7])))
    (folder / "rgba.png").write_bytes(png(1, 1, 6, bytes([10, 20, 30, 40])))
    (folder / "note.jpg").write_bytes(b"not an image")
    got = {os.path.basename(r.image_id): list(r.image.data) for r in landing.read_images(spark, str(folder)).collect()}
    assert got == {"rgb.png": [30, 20, 10], "grey.png": [7, 7, 7], "rgba.png": [30, 20, 10]}
    with pytest.raises(Exception):
        landing.read_images(spark, str(folder), on_invalid="error").collect()


def test_long_decimal_samples_parse(spark):
    df = spark.createDataFrame([("z", "P2 1 1 255 0007"), ("y", "P2 1 1 255 99999999999999999999")],
                               schema.PGM_TEXTS)
    got = {r.path: r.data for r in pgm.pgm_images(df).collect()}
    assert got == {"z": bytes([7])}
    assert codec.parse_pgm_text(b"P2 1 1 255 0007").reshape(-1).tolist() == [7]


def test_binary_file_listing_feeds_the_jobs(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.png").write_bytes(png(2, 1, 2, bytes([1, 2, 3, 4, 5, 6])))
    (folder / "b.txt").write_bytes(b"note")
    files = landing.read_binary_files(spark, str(folder))
    assert files.columns == ["path", "modification_time", "length", "content"]
    out = str(tmp_path / "decoded")
    landing.decode_image_files(files, out)
    got = spark.read.parquet(out).collect()
    assert len(got) == 1 and got[0].data == bytes([3, 2, 1, 6, 5, 4])
    assert [r.path for r in landing.select_files_by_glob(files, "*.png").collect()] == [got[0].path]


def test_read_images_grey(spark, tmp_path):
    folder = tmp_path / "grey"
    folder.mkdir()
    (folder / "rgb.png").write_bytes(png(1, 1, 2, bytes([10, 20, 30])))
    row = landing.read_images(spark, str(folder), color=False).first()
    assert (row.image.nChannels, row.image.mode) == (1, 0)
    assert list(row.image.data) == [(1868 * 30 + 9617 * 20 + 4899 * 10 + 8192) >> 14]


def test_over_long_numbers_and_images_are_undecodable():
    # Files made up for the test.
    for text in (b"P2 2 1 255 1 " + b"9" * 5000, b"P2 " + b"9" * 5000 + b" 1 255 1", b"P2 2 1 255 1 -1"):
        with pytest.raises(codec.Undecodable):
            codec.decode_to_bgr(text)
    assert codec.decode_to_bgr(b"P2 2 1 255 " + b"0" * 5000 + b"7 8")[0, :, 0].tolist() == [7, 8]
    small = png(3, 3, 2, bytes(27), [0])
    big = png(300, 300, 2, bytes(270000), [0])
    head, tail = small[:small.index(b"IDAT") - 4], big[big.index(b"IDAT") - 4:]
    with pytest.raises(codec.Undecodable):
        codec.decode_to_bgr(head + tail)
