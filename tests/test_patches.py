"""Patch statistics against a direct NumPy computation from the bundle table."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera import schema
from tessera.plans import tables
from tessera.sources import matrix


def _kept_from_table(root, size=64):
    rows = pq.read_table(os.path.join(root, "float_bundle.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["image_id"], r)
    kept = {}
    for key, r in seen.items():
        ras, cs = r["raster"], r["header"]["color_space"]
        if ras is None or cs not in ("RGB", "LUM") or ras["width"] < size or ras["height"] < size:
            continue
        v = np.asarray(ras["values"], dtype=np.float64)
        h, w, c = ras["height"], ras["width"], ras["nChannels"]
        g = v if cs == "LUM" else 0.299 * v[0::3] + 0.587 * v[1::3] + 0.114 * v[2::3]
        kept[key] = g.reshape(h, w)
    return kept


def _patches(g, size=64, grid=10):
    h, w = g.shape
    out = {}
    for i in range(grid):
        for j in range(grid):
            x0 = (w - size) * i // grid
            y0 = (h - size) * j // grid
            out[(i, j)] = (x0, y0, g[y0:y0 + size, x0:x0 + size].reshape(-1))
    return out


@pytest.fixture(scope="module")
def expected(sf001):
    kept = _kept_from_table(sf001)
    pats = {k: _patches(g) for k, g in kept.items()}
    allp = np.array([p for d in pats.values() for (_, _, p) in d.values()])
    mean = allp.mean(axis=0)
    c = 32
    y, x = np.mgrid[0:64, 0:64]
    gw = np.exp(-((y - c) ** 2 + (x - c) ** 2) / 200.0).reshape(-1)
    gw /= np.linalg.norm(gw)
    z = (allp - mean) * gw
    return {"pats": pats, "mean": mean, "w": gw, "S": z.T @ z}


def test_extract_patches(spark, sf001, expected):
    got = tables.extract_patches(spark, sf001).collect()
    assert len(got) == 100 * len(expected["pats"])
    for r in got:
        x0, y0, p = expected["pats"][r.image_id][(r.grid_x, r.grid_y)]
        assert (r.x0, r.y0) == (x0, y0)
        np.testing.assert_allclose(r.patch, p, rtol=1e-9)


def test_mean_and_weighted_centred(spark, sf001, expected):
    cells = tables.compute_mean_job(spark, sf001).toPandas()
    m = np.zeros(4096)
    m[cells.row * 64 + cells.col] = cells.value
    assert len(cells) == 4096
    np.testing.assert_allclose(m, expected["mean"], rtol=1e-9)
    z = tables.weighted_centred_patches(spark, sf001).collect()
    for r in z[:50]:
        _, _, p = expected["pats"][r.image_id][(r.grid_x, r.grid_y)]
        np.testing.assert_allclose(r.z, (p - expected["mean"]) * expected["w"], rtol=1e-7, atol=1e-12)


def test_image_scatter_sums_to_scatter_matrix(spark, sf001, expected):
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer
    from pyspark.sql import functions as F

    per_image = tables.image_scatter(spark, sf001)
    ids = {r.image_id for r in per_image.select("image_id").distinct().collect()}
    assert ids == set(expected["pats"])
    summed = per_image.groupBy("row").agg(vector_to_array(Summarizer.sum(array_to_vector("values")))
                                         .alias("values")).collect()
    S = np.zeros((4096, 4096))
    for r in summed:
        S[r.row] = r.values
    assert per_image.where(F.col("row") == 0).count() == len(ids)
    np.testing.assert_allclose(S, expected["S"], rtol=1e-6, atol=1e-9 * np.max(np.diag(expected["S"])))


def test_weighting_and_centring_separately(spark, sf001, expected):
    w = {(r.image_id, r.grid_x, r.grid_y): r.patch for r in tables.gaussian_weight(spark, sf001).collect()}
    c = {(r.image_id, r.grid_x, r.grid_y): r.patch for r in tables.center_patches(spark, sf001).collect()}
    assert len(w) == len(c) == 100 * len(expected["pats"])
    total = np.zeros(4096)
    for (key, i, j), p in c.items():
        _, _, raw = expected["pats"][key][(i, j)]
        np.testing.assert_allclose(p, raw - expected["mean"], rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(w[(key, i, j)], raw * expected["w"], rtol=1e-9)
        total += np.asarray(p)
    np.testing.assert_allclose(total, 0, atol=1e-9)


def test_luma(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "float_bundle.parquet")).to_pylist()
    got = {r.image_id: r for r in tables.to_luma(spark, sf001).collect()}
    for r in rows:
        ras, cs = r["raster"], r["header"]["color_space"]
        if ras is None or cs not in ("RGB", "LUM"):
            assert r["image_id"] not in got
            continue
        v = np.asarray(ras["values"])
        exp = v if cs == "LUM" else 0.299 * v[0::3] + 0.587 * v[1::3] + 0.114 * v[2::3]
        np.testing.assert_allclose(got[r["image_id"]].values, exp, rtol=1e-9)


def test_component_fit_adds_up(spark, sf001, expected):
    fit = {r.image_id: r for r in tables.patch_component_fit(spark, sf001).collect()}
    assert set(fit) == set(expected["pats"])
    values, vectors = np.linalg.eigh(expected["S"])
    for key, grid in expected["pats"].items():
        z = np.array([(raw - expected["mean"]) * expected["w"] for _, _, raw in grid.values()])
        np.testing.assert_allclose(fit[key].energy, (z ** 2).sum(), rtol=1e-6)
        np.testing.assert_allclose(fit[key].captured, ((z @ vectors[:, -15:]) ** 2).sum(), rtol=1e-3)
        np.testing.assert_allclose(fit[key].share, fit[key].captured / fit[key].energy)
    np.testing.assert_allclose(sum(r.captured for r in fit.values()), values[-15:].sum(), rtol=1e-6)
