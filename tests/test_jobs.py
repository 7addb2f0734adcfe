"""End-to-end jobs on made-up landing files, against plain-Python definitions."""

import datetime
import random

import pytest

from tessera import schema
from tessera.plans import landing
from tessera.sources import pgm

import brute
from pngs import png

T0 = datetime.datetime(2026, 4, 1, tzinfo=datetime.timezone.utc)
SIZES = [(1, 1), (3, 5), (9, 7), (17, 20), (24, 16)]


@pytest.fixture(scope="module")
def landing_files(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for i, (h, w) in enumerate(SIZES):
        rgb = bytes(rng.choice((0, 255, rng.randrange(256), 40 * (i % 5))) for _ in range(h * w * 3))
        path = f"file:///landing/made-up/img{i}.png"
        content = png(w, h, 2, rgb, filters=[0, 1, 2, 3, 4])
        rows.append((path, T0, len(content), content))
        bgr = bytearray()
        for p in range(h * w):
            bgr += bytes([rgb[3 * p + 2], rgb[3 * p + 1], rgb[3 * p]])
        expected[path] = (h, w, bytes(bgr))
    rows.append(("file:///landing/made-up/note.txt", T0, 4, b"note"))
    return spark.createDataFrame(rows, schema.BINARY_FILES), expected


def _run(spark, job, files, tmp_out, **kw):
    out = tmp_out + "/out"
    job(files, out, **kw)
    return {r.path: r for r in spark.read.parquet(out).collect()}


def test_median_jobs(spark, landing_files, tmp_out):
    files, exp = landing_files
    whole = _run(spark, landing.run_median_job, files, tmp_out)
    assert set(whole) == set(exp)
    for path, (h, w, bgr) in exp.items():
        assert whole[path].data == brute.median(bgr, h, w, 3, 3)


def test_tiled_median_jobs(spark, landing_files, tmp_path):
    files, exp = landing_files
    tiled = _run(spark, landing.run_median_tiled_job, files, str(tmp_path / "a"), k=5, blocks=4)
    halo = _run(spark, landing.run_median_tiled_halo_job, files, str(tmp_path / "b"), k=5, blocks=4,
                partitions=3)
    for path, (h, w, bgr) in exp.items():
        assert halo[path].data == brute.median(bgr, h, w, 3, 5)
        assert tiled[path].data == brute.tiled(bgr, h, w, 3, 4, lambda t, th, tw: brute.median(t, th, tw, 3, 5))


def test_sobel_and_edge_jobs(spark, landing_files, tmp_path):
    files, exp = landing_files
    sob = _run(spark, landing.run_sobel_job, files, str(tmp_path / "s"))
    tiled = _run(spark, landing.run_edges_tiled_job, files, str(tmp_path / "e"))
    halo = _run(spark, landing.run_edges_tiled_halo_job, files, str(tmp_path / "h"))
    for path, (h, w, bgr) in exp.items():
        g = brute.gray(bgr, h, w, 3)
        gx, gy = brute.sobel(g, h, w, 3)
        assert (sob[path].gx, sob[path].gy) == (gx, gy)
        assert halo[path].edges == brute.edges(g, h, w, 3, 50)
        assert tiled[path].edges == brute.tiled(g, h, w, 1, 8, lambda t, th, tw: brute.edges(t, th, tw, 7, 250))
        assert (halo[path].height, halo[path].width) == (h, w)


def test_pgm_ingest_job(spark, tmp_out):
    # Made-up plain PGM texts.
    texts = spark.createDataFrame([("a.pgm", "P2\n2 2\n255\n1 2\n3 4\n"), ("b.pgm", "P2\n2 2\n255\n1 2\n"),
                                   ("a.pgm", "P2\n2 2\n255\n1 2\n3 4\n")], schema.PGM_TEXTS)
    out = tmp_out + "/pgm"
    pgm.pgm_ingest(texts, out)
    assert [(r.path, r.height, r.width, r.data) for r in spark.read.parquet(out).collect()] == \
        [("a.pgm", 2, 2, bytes([1, 2, 3, 4]))]
    assert [(r.path, r.reason) for r in spark.read.parquet(out + "_quarantine").collect()] == \
        [("b.pgm", "wrong number of samples")]
    with pytest.raises(Exception):
        pgm.pgm_ingest(texts, out)
