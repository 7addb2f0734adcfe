"""Similar images against a comparison of all pairs."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tessera import schema
from tessera.operators import similar
from tessera.plans import landing, tables


def check(rows, histograms, k=10):
    """Every row is a true pair with its exact similarity; returns the share of rows that are hits."""
    paths = sorted(histograms)
    place = {p: i for i, p in enumerate(paths)}
    table = np.array([histograms[p] for p in paths])
    truth = np.array([np.minimum(row, table).sum(axis=1) for row in table])
    by_path = {p: [] for p in paths}
    for r in rows:
        by_path[r.path].append(r)
    hits = total = 0
    for path, found in by_path.items():
        found.sort(key=lambda r: r.rank)
        i, want = place[path], min(k, len(paths) - 1)
        assert [r.rank for r in found] == list(range(1, want + 1))
        assert len({r.similar_path for r in found} - {path}) == want
        got = np.array([r.similarity for r in found])
        assert np.allclose(got, [truth[i, place[r.similar_path]] for r in found], rtol=0, atol=1e-9)
        assert (np.diff(got) <= 1e-9).all()
        last = np.sort(np.delete(truth[i], i))[::-1][:want][-1:]
        hits, total = hits + int((got >= last - 1e-9).sum()), total + want
    return hits / total if total else 1.0


def run(spark, histograms, **how):
    rows = [(p, np.asarray(h, float).tobytes()) for p, h in histograms.items()]
    return similar.most_similar(spark.createDataFrame(rows, "path string, histogram binary"), **how).collect()


def test_landing_images(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        histograms = {}
        for r in tables.decode_image_files(spark, root).collect():
            b, g, red = (np.frombuffer(r.data, np.uint8)[c::3] // 64 for c in range(3))
            histograms[r.path] = np.bincount(b * 16 + g * 4 + red, minlength=64) / (r.height * r.width)
        assert check(tables.similar_images_job(spark, root).collect(), histograms) == 1


def test_search_in_many_cells_finds_nearly_all(spark):
    # made-up photographs: a few colours each, in shares that differ from one to the next
    rng = np.random.default_rng(8)
    themes = rng.dirichlet(np.full(64, 0.05), 60)
    histograms = {f"{i}.png": rng.dirichlet(themes[i % 60] * 40 + 0.01) for i in range(3000)}
    assert check(run(spark, histograms, cell=32), histograms) >= 0.95


def test_copies_and_crowded_cells(spark, monkeypatch):
    # a third of the images are all black, and cells are compared in many small parts
    monkeypatch.setattr(similar, "_BLOCK", 7)
    rng = np.random.default_rng(9)
    black = np.eye(64)[0]
    histograms = {f"{i}.png": black if i % 3 == 0 else rng.dirichlet(np.full(64, 0.2)) for i in range(150)}
    assert check(run(spark, histograms), histograms) == 1


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_collections(spark, count):
    histograms = {str(i): np.eye(64)[i] for i in range(count)}
    assert check(run(spark, histograms), histograms) == 1


def test_refuses_to_overwrite(spark, tmp_out):
    with pytest.raises(Exception, match="exist"):
        landing.run_similar_images_job(spark.createDataFrame([], schema.BINARY_FILES), tmp_out)


def test_memory_of_a_search_among_all_cells():
    histograms = np.random.default_rng(5).dirichlet(np.full(similar.BINS, 0.2), similar.MAX_CELLS)
    rows = pa.RecordBatch.from_arrays([pa.array([str(i) for i in range(1024)]),
                                       pa.array([h.tobytes() for h in histograms[:1024]])], ["id", "histogram"])
    tracemalloc.start()
    found = [cells[0] for batch in similar._nearest_cells(iter([rows]), histograms, 16) for cells in batch.column(2).to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == list(range(1024))
    assert peak < 32 << 20
