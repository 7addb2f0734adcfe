"""Properties of the pixel kernels, checked with Hypothesis on random small images."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions import kernels as K


@st.composite
def images(draw, max_side=24):
    h = draw(st.integers(1, max_side))
    w = draw(st.integers(1, max_side))
    c = draw(st.sampled_from([1, 3, 4]))
    seed = draw(st.integers(0, 2**31 - 1))
    rng = np.random.default_rng(seed)
    return rng.integers(0, 256, size=(h, w, c), dtype=np.uint8)


def _assemble(tiles, shape, halo):
    out = np.full(shape, -1, dtype=np.int32)
    for i, j, y0, x0, th, tw, (pt, pb, pl, pr), view in tiles:
        core = view[pt:pt + th, pl:pl + tw]
        assert (out[y0:y0 + th, x0:x0 + tw] == -1).all()
        out[y0:y0 + th, x0:x0 + tw] = core
    return out


@settings(max_examples=60, deadline=None)
@given(images(), st.integers(1, 9), st.integers(0, 7))
def test_split_and_reassemble_restores_image(px, blocks, halo):
    tiles = list(K.split_image(px, blocks, halo))
    tiles.reverse()
    assert (_assemble(tiles, px.shape, halo) == px).all()


@settings(max_examples=40, deadline=None)
@given(images(), st.integers(1, 8), st.sampled_from([1, 3, 5, 7]))
def test_halo_tiling_equals_whole_median(px, blocks, k):
    r = k // 2
    tiles = [(i, j, y0, x0, th, tw, pads, K.median_filter(np.ascontiguousarray(view), k))
             for i, j, y0, x0, th, tw, pads, view in K.split_image(px, blocks, r)]
    assert (_assemble(tiles, px.shape, r) == K.median_filter(px, k)).all()


@settings(max_examples=40, deadline=None)
@given(images(), st.integers(1, 8), st.sampled_from([3, 5, 7]))
def test_halo_tiling_equals_whole_edges(px, blocks, k):
    gray = K.gray_from_bgr(px)[:, :, None]
    r = k // 2
    tiles = [(i, j, y0, x0, th, tw, pads, K.edge_map(np.ascontiguousarray(view[:, :, 0]), k, 50)[:, :, None])
             for i, j, y0, x0, th, tw, pads, view in K.split_image(gray, blocks, r)]
    whole = K.edge_map(gray[:, :, 0], k, 50)[:, :, None]
    assert (_assemble(tiles, gray.shape, r) == whole).all()


@given(st.integers(1, 40), st.integers(1, 12))
def test_mirror_index_stays_in_range(n, r):
    idx = K.mirror_index(n, r)
    assert idx.min() >= 0 and idx.max() < n
    assert (idx[r:r + n] == np.arange(n)).all()
