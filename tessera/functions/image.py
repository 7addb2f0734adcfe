"""Column functions over image structs.

An *image* column is any struct with ``height``, ``width``, ``nChannels``
and ``data`` (row-major interleaved uint8 samples): Spark's image schema,
the decoded landing table and tiles all qualify.  A *raster* column is a
struct with ``height``, ``width``, ``nChannels`` and ``values``
(array<double>).

Each function is one Arrow-batched UDF, so it keeps column pruning and
predicate pushdown below it and never shuffles.  A null or malformed input
gives a null output.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions import arrowio, kernels


def image_struct(image) -> Column:
    """Just the fields of an image column that the functions here read."""
    image = F.col(image) if isinstance(image, str) else image
    return F.struct(image["height"].alias("height"), image["width"].alias("width"),
                    image["nChannels"].alias("nChannels"), image["data"].alias("data"))


def _raster_struct(raster) -> Column:
    raster = F.col(raster) if isinstance(raster, str) else raster
    return F.struct(raster["height"].alias("height"), raster["width"].alias("width"),
                    raster["nChannels"].alias("nChannels"), raster["values"].alias("values"))


def raster_rows(arr: pa.Array):
    """(height, width, channels, H×W×C float64 array or None) per raster row."""
    h, w, c, values = arrowio.struct_fields(arr, "height", "width", "nChannels", "values")
    hs, ws, cs = arrowio.int_column(h), arrowio.int_column(w), arrowio.int_column(c)
    views = arrowio.double_list_views(values)
    for i in range(len(arr)):
        v = views[i]
        hi, wi, ci = int(hs[i]), int(ws[i]), int(cs[i])
        if v is None or hi < 0 or wi < 0 or ci < 1 or v.size != hi * wi * ci:
            yield hi, wi, ci, None
        else:
            yield hi, wi, ci, v.reshape(hi, wi, ci)


@functools.lru_cache(maxsize=None)
def _median_udf(k: int):
    @F.arrow_udf("binary")
    def median(arr: pa.Array) -> pa.Array:
        return arrowio.binary_array([None if px is None else kernels.median_filter(px, k)
                                     for _, _, _, px in arrowio.image_rows(arr)])
    return median


def median_filter(image, k: int = 3) -> Column:
    """k×k per-channel median (edge repeats); same shape as the input."""
    return _median_udf(int(k))(image_struct(image))


@functools.lru_cache(maxsize=None)
def _gray_udf():
    @F.arrow_udf("binary")
    def gray(arr: pa.Array) -> pa.Array:
        return arrowio.binary_array([None if px is None else kernels.gray_from_bgr(px)
                                     for _, _, _, px in arrowio.image_rows(arr)])
    return gray


def to_gray(image) -> Column:
    """8-bit grey, one byte per pixel: (1868·B + 9617·G + 4899·R + 8192) >> 14.

    Grey input passes through; alpha is ignored.
    """
    return _gray_udf()(image_struct(image))


@functools.lru_cache(maxsize=None)
def _sobel_udf(k: int):
    @F.arrow_udf("struct<gx:binary,gy:binary>")
    def sobel(arr: pa.Array) -> pa.Array:
        gxs, gys = [], []
        for _, _, _, px in arrowio.image_rows(arr):
            if px is None:
                gxs.append(None)
                gys.append(None)
            else:
                gx, gy = kernels.sobel_gradients(kernels.gray_from_bgr(px), k)
                gxs.append(gx)
                gys.append(gy)
        gx_arr = arrowio.binary_array(gxs)
        mask = pa.array([g is None for g in gxs])
        return pa.StructArray.from_arrays([gx_arr, arrowio.binary_array(gys)], names=["gx", "gy"],
                                          mask=mask if gx_arr.null_count else None)
    return sobel


def sobel_gradients(image, k: int = 3) -> Column:
    """Struct of clamped Sobel gradients ``gx``, ``gy`` of the image's grey form."""
    return _sobel_udf(int(k))(image_struct(image))


@functools.lru_cache(maxsize=None)
def _edges_udf(k: int, threshold: int):
    @F.arrow_udf("binary")
    def edges(arr: pa.Array) -> pa.Array:
        return arrowio.binary_array([
            None if px is None else kernels.edge_map(kernels.gray_from_bgr(px), k, threshold)
            for _, _, _, px in arrowio.image_rows(arr)])
    return edges


def edge_map(image, k: int = 3, threshold: int = 50) -> Column:
    """One byte per pixel: 255 where gx² + gy² < threshold², else 0."""
    return _edges_udf(int(k), int(threshold))(image_struct(image))


@functools.lru_cache(maxsize=None)
def _raster_udf():
    @F.arrow_udf("array<double>")
    def raster(arr: pa.Array) -> pa.Array:
        return arrowio.double_list_array([None if px is None else kernels.raster_from_bgr(px)
                                          for _, _, _, px in arrowio.image_rows(arr)])
    return raster


def to_raster(image) -> Column:
    """Float RGB values in 0..1 (v/255), interleaved, from BGR, BGRA or grey bytes."""
    return _raster_udf()(image_struct(image))


@functools.lru_cache(maxsize=None)
def _luma_udf():
    @F.arrow_udf("array<double>")
    def luma(arr: pa.Array) -> pa.Array:
        out = []
        for _, _, c, px in raster_rows(arr):
            out.append(None if px is None or c not in (1, 3) else kernels.luma(px.reshape(-1), c))
        return arrowio.double_list_array(out)
    return luma


def to_luma(raster) -> Column:
    """Per-pixel 0.299·R + 0.587·G + 0.114·B of a 3-band raster; 1 band passes through."""
    return _luma_udf()(_raster_struct(raster))


@functools.lru_cache(maxsize=None)
def _blur_udf(kx: int, ky: int):
    @F.arrow_udf("array<double>")
    def blur(arr: pa.Array) -> pa.Array:
        return arrowio.double_list_array([None if px is None else kernels.box_blur(px, kx, ky)
                                          for _, _, _, px in raster_rows(arr)])
    return blur


def box_blur(raster, kx: int = 5, ky: int = 5) -> Column:
    """Unweighted kx×ky window mean per channel of a float raster (mirror border)."""
    return _blur_udf(int(kx), int(ky))(_raster_struct(raster))


@functools.lru_cache(maxsize=None)
def _checksum_udf():
    @F.arrow_udf("struct<samples:bigint,sum_v:bigint,sum_weighted:bigint>")
    def checksums(arr: pa.Array) -> pa.Array:
        data = arrowio.binary_views(arr)
        n = len(data)
        samples = np.zeros(n, np.int64)
        sums = np.zeros(n, np.int64)
        weighted = np.zeros(n, np.int64)
        mask = np.zeros(n, bool)
        for i, v in enumerate(data):
            if v is None:
                mask[i] = True
                continue
            samples[i] = v.size
            vi = v.astype(np.int64)
            sums[i] = int(vi.sum())
            if v.size < (1 << 26):
                weighted[i] = int(np.dot(vi, np.arange(1, v.size + 1, dtype=np.int64)))
            else:
                # Exact integers for very large images: accumulate in Python ints per block.
                total = 0
                for s in range(0, v.size, 1 << 24):
                    blk = vi[s:s + (1 << 24)]
                    total += int(np.dot(blk, np.arange(s + 1, s + 1 + blk.size, dtype=np.int64)))
                weighted[i] = total
        m = pa.array(mask) if mask.any() else None
        return pa.StructArray.from_arrays(
            [pa.array(samples), pa.array(sums), pa.array(weighted)],
            names=["samples", "sum_v", "sum_weighted"], mask=m)
    return checksums


def pixel_checksums(data) -> Column:
    """Struct of exact integer checksums of a binary column: byte count, Σ v, Σ v·(offset+1)."""
    data = F.col(data) if isinstance(data, str) else data
    return _checksum_udf()(data)


@functools.lru_cache(maxsize=None)
def _channel_mean_udf():
    @F.arrow_udf("struct<r:double,g:double,b:double>")
    def means(arr: pa.Array) -> pa.Array:
        n = len(arr)
        out = np.full((n, 3), np.nan)
        mask = np.zeros(n, bool)
        for i, (_, _, c, px) in enumerate(raster_rows(arr)):
            if px is None or c != 3 or px.size == 0:
                mask[i] = True
                continue
            out[i] = px.reshape(-1, 3).mean(axis=0)
        m = pa.array(mask) if mask.any() else None
        return pa.StructArray.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1]),
                                           pa.array(out[:, 2])], names=["r", "g", "b"], mask=m)
    return means


@functools.lru_cache(maxsize=None)
def _balance_udf(target: tuple[float, ...]):
    @F.arrow_udf("array<double>")
    def balance(arr: pa.Array) -> pa.Array:
        out = []
        for _, _, c, px in raster_rows(arr):
            if px is None or c != len(target) or px.size == 0:
                out.append(None)
                continue
            mean = px.reshape(-1, c).mean(axis=0)
            dark = mean == 0
            scaled = px / np.where(dark, 1, mean) * np.where(dark, 1, target)
            out.append(np.minimum(scaled, 1))
        return arrowio.double_list_array(out)
    return balance


def balance_channels(raster, target) -> Column:
    """Values with each channel scaled from its own mean to ``target``'s, cut at 1; black channels stay."""
    return _balance_udf(tuple(map(float, target)))(_raster_struct(raster))


def channel_means(raster) -> Column:
    """Struct ``r, g, b``: means over all pixels of the 1st, 2nd and 3rd interleaved value."""
    return _channel_mean_udf()(_raster_struct(raster))


@functools.lru_cache(maxsize=None)
def _diff_udf():
    @F.arrow_udf("bigint")
    def differing(arr: pa.Array) -> pa.Array:
        a_views = arrowio.binary_views(arr.field("a"))
        b_views = arrowio.binary_views(arr.field("b"))
        out = []
        for a, b in zip(a_views, b_views):
            if a is None or b is None or a.size != b.size:
                out.append(None)
            else:
                out.append(int(np.count_nonzero(a != b)))
        return pa.array(out, pa.int64())
    return differing


def count_differing(a, b) -> Column:
    """Number of byte positions where two equally long binary columns differ."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return _diff_udf()(F.struct(a.alias("a"), b.alias("b")))


@functools.lru_cache(maxsize=None)
def _count_udf(value: int):
    @F.arrow_udf("bigint")
    def count_value(arr: pa.Array) -> pa.Array:
        return pa.array([None if v is None else int(np.count_nonzero(v == value))
                         for v in arrowio.binary_views(arr)], pa.int64())
    return count_value


def count_byte(data, value: int) -> Column:
    """Number of bytes equal to ``value`` in a binary column."""
    data = F.col(data) if isinstance(data, str) else data
    return _count_udf(int(value))(data)


_PADS = ("pad_top", "pad_bottom", "pad_left", "pad_right")


@functools.lru_cache(maxsize=None)
def _core_udf(kind: str, k: int, threshold: int):
    @F.arrow_udf("binary")
    def core(arr: pa.Array) -> pa.Array:
        pads = [arrowio.int_column(f) for f in arrowio.struct_fields(arr, *_PADS)]
        out = []
        for i, (_, _, _, px) in enumerate(arrowio.image_rows(arr)):
            if px is None:
                out.append(None)
                continue
            margin = tuple(int(p[i]) for p in pads)
            if kind == "median":
                out.append(kernels.median_filter(px, k, margin))
            else:
                out.append(kernels.edge_map(kernels.gray_from_bgr(px), k, threshold, margin))
        return arrowio.binary_array(out)
    return core


def _with_pads(tile) -> Column:
    tile = F.col(tile) if isinstance(tile, str) else tile
    return F.struct(tile["height"].alias("height"), tile["width"].alias("width"),
                    tile["nChannels"].alias("nChannels"), tile["data"].alias("data"),
                    *[tile[p].alias(p) for p in _PADS])


def median_filter_core(tile, k: int = 3) -> Column:
    """Median of a tile that carries a halo, computed for its core only (the halo is input).

    ``tile`` is a struct with the full (core plus halo) height and width,
    nChannels, data and the four pad sizes.
    """
    return _core_udf("median", int(k), 0)(_with_pads(tile))


def edge_map_core(tile, k: int = 3, threshold: int = 50) -> Column:
    """Edge map of a tile that carries a halo, computed for its core only."""
    return _core_udf("edges", int(k), int(threshold))(_with_pads(tile))


@functools.lru_cache(maxsize=None)
def _seam_udf(kind: str, k: int, threshold: int, blocks: int):
    def run(px):
        if kind == "median":
            return kernels.median_filter(px, k)
        return kernels.edge_map(px[:, :, 0], k, threshold)[:, :, None]

    @F.arrow_udf("bigint")
    def differing(arr: pa.Array) -> pa.Array:
        out = []
        for _, _, c, px in arrowio.image_rows(arr):
            if px is None:
                out.append(None)
                continue
            if kind == "edges" and c > 1:
                px = kernels.gray_from_bgr(px)[:, :, None]
            whole = run(px)
            out.append(sum(int((run(np.ascontiguousarray(view)) != whole[y:y + h, x:x + w]).sum())
                           for _, _, y, x, h, w, _, view in kernels.split_image(px, blocks, 0)))
        return pa.array(out, pa.int64())
    return differing


def seam_differences(image, kind: str, k: int, threshold: int = 0, blocks: int = 8) -> Column:
    """How many samples change when a filter runs on each tile alone instead of on the whole image.

    ``kind`` is ``median`` or ``edges`` (of the grey form).  Only the count leaves the
    Python step, so duplicates can be removed afterwards without moving pixels.
    """
    return _seam_udf(kind, int(k), int(threshold), int(blocks))(image_struct(image))
