"""Bright objects and image pyramids against plain-Python definitions."""

import datetime
import random

import numpy as np
import pytest

from tessera import schema
from tessera.operators import objects, pyramid
from tessera.plans import landing

import brute
from pngs import png

SIZES = [(1, 1), (1, 9), (9, 1), (2, 2), (5, 4), (8, 8), (13, 21), (33, 17)]


def flood(mask):
    """Objects found by walking from each first pixel to its neighbours."""
    h, w = mask.shape
    seen, rows = set(), []
    for y in range(h):
        for x in range(w):
            if not mask[y, x] or (y, x) in seen:
                continue
            todo, area = [(y, x)], []
            seen.add((y, x))
            while todo:
                a, b = todo.pop()
                area.append((a, b))
                for p in ((a - 1, b), (a + 1, b), (a, b - 1), (a, b + 1)):
                    if 0 <= p[0] < h and 0 <= p[1] < w and mask[p] and p not in seen:
                        seen.add(p)
                        todo.append(p)
            ys, xs = zip(*area)
            rows.append((len(rows) + 1, min(ys), min(xs), max(ys) - min(ys) + 1, max(xs) - min(xs) + 1, len(area)))
    return rows


@pytest.mark.parametrize("share", [0.0, 0.3, 0.55, 0.8, 1.0])
def test_objects_equal_a_flood_fill(share):
    rng = np.random.default_rng(5)
    for h, w in SIZES * 5:
        mask = rng.random((h, w)) < share
        assert list(map(tuple, objects.find_objects(mask).tolist())) == flood(mask)


def test_a_spiral_is_one_object():
    # one path winds inwards, so its runs meet only after many steps
    n = 41
    mask = np.zeros((n, n), bool)
    y, x, dy, dx = 0, 0, 0, 1
    mask[0, 0] = True
    while True:
        def free(a, b):
            return 0 <= a < n and 0 <= b < n and not mask[a, b]
        if not free(y + dy, x + dx) or (0 <= y + 2 * dy < n and 0 <= x + 2 * dx < n and mask[y + 2 * dy, x + 2 * dx]):
            dy, dx = dx, -dy
            if not free(y + dy, x + dx) or (0 <= y + 2 * dy < n and 0 <= x + 2 * dx < n
                                            and mask[y + 2 * dy, x + 2 * dx]):
                break
        y, x = y + dy, x + dx
        mask[y, x] = True
    assert list(map(tuple, objects.find_objects(mask).tolist())) == flood(mask)
    assert len(flood(mask)) == 1


def halved(data, h, w):
    out = bytearray()
    for y in range(0, h, 2):
        for x in range(0, w, 2):
            for c in range(3):
                v = [data[(a * w + b) * 3 + c] for a in (y, y + 1) for b in (x, x + 1) if a < h and b < w]
                out.append((2 * sum(v) + len(v)) // (2 * len(v)))
    return bytes(out), (h + 1) // 2, (w + 1) // 2


@pytest.fixture(scope="module")
def files(spark):
    """Made-up landing files: noise with bright blocks, one flat image and one that is no image."""
    rng = random.Random(3)
    when = datetime.datetime(2026, 4, 1, tzinfo=datetime.timezone.utc)
    rows, images = [], {}
    for i, (h, w) in enumerate([*SIZES, (12, 12)]):
        if i == len(SIZES):
            rgb = bytes([90]) * (h * w * 3)
        else:
            rgb = bytes(min(255, rng.randrange(60) + 180 * ((y // 4 + x // 5) % 2)) for y in range(h) for x in range(w)
                        for _ in range(3))
        path = f"file:///landing/made-up/{i}.png"
        content = png(w, h, 2, rgb)
        rows.append((path, when, len(content), content))
        images[path] = (h, w, b"".join(rgb[p:p + 3][::-1] for p in range(0, len(rgb), 3)))
    rows += [rows[5], ("file:///landing/made-up/note.txt", when, 4, b"note")]
    return spark.createDataFrame(rows, schema.BINARY_FILES), images


def test_objects_of_landing_files(spark, files, tmp_out):
    table, images = files
    landing.run_count_objects_job(table, tmp_out + "/objects")
    got = sorted(map(tuple, spark.read.parquet(tmp_out + "/objects").collect()))
    expected = []
    for path, (h, w, bgr) in images.items():
        clean = brute.median(bgr, h, w, 3, 3)
        grey = np.array([(1868 * b + 9617 * g + 4899 * r + 8192) >> 14
                         for b, g, r in zip(clean[::3], clean[1::3], clean[2::3])]).reshape(h, w)
        expected += [(path, *row) for row in flood(grey > grey.mean())]
    assert got == sorted(expected) and got


def test_pyramid_of_landing_files(spark, files, tmp_out):
    table, images = files
    out = tmp_out + "/tiles"
    landing.run_tile_pyramid_job(table, out, side=4)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in spark.read.parquet(out).collect()}
    expected = {}
    for path, (h, w, data) in images.items():
        level = 0
        while True:
            for y in range(0, h, 4):
                for x in range(0, w, 4):
                    b, r = min(y + 4, h), min(x + 4, w)
                    expected[path, level, y // 4, x // 4] = (b - y, r - x, brute.crop(data, w, 3, y, b, x, r))
            if h <= 4 and w <= 4:
                break
            (data, h, w), level = halved(data, h, w), level + 1
    assert got.keys() == expected.keys()
    assert all(got[k] == (v[0], v[1], bytes(v[2])) for k, v in expected.items())
    view = landing.read_tiles(spark, out, "file:///landing/made-up/7.png", 0, (1, 2), (0, 1))
    assert sorted((r.tile_row, r.tile_col) for r in view.collect()) == [(1, 0), (1, 1), (2, 0), (2, 1)]


def test_images_without_pixels_have_no_tiles_and_no_objects(spark):
    empty = [("a", None), ("b", ("b", -1, -1, -1, -1, b"")), ("c", ("c", 2, 2, 3, 16, b"short"))]
    image = schema.IMAGE_FRAMES["image"].dataType.simpleString()
    frames = spark.createDataFrame(empty, f"path string, image {image}")
    assert pyramid.tile_pyramid(frames).count() == 0
    assert objects.count_objects(frames).count() == 0
    with pytest.raises(ValueError):
        pyramid.tile_pyramid(frames, 0)
