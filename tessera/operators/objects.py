"""Bright objects in images: connected areas above the image's mean grey value."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import arrowio, kernels
from tessera.functions.image import image_struct

_FIELDS = ("object", "top", "left", "height", "width", "pixels")


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's component, for ``n`` nodes and edges a–b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        # hook the roots of both ends, then let every node jump to its root
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        while (up := root[root] != root).any():
            root[up] = root[root[up]]
        if np.array_equal(root, before):
            return root


def find_objects(mask: np.ndarray) -> np.ndarray:
    """One row (object, top, left, height, width, pixels) per area of set pixels that share sides.

    Objects are numbered from 1 in the row-major order of their first pixels.  The work is
    done on runs of set pixels within a row, not on single pixels.
    """
    h, w = mask.shape
    stride = w + 1
    line = np.zeros(h * stride + 1, np.int8)
    line[1:].reshape(h, stride)[:, :w] = mask
    step = np.diff(line, append=0)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    if not start.size:
        return np.empty((0, len(_FIELDS)), np.int64)
    # runs of the row above that touch each run
    low = np.searchsorted(end, start - stride, "right")
    count = np.maximum(np.searchsorted(start, end - stride, "left") - low, 0)
    below = np.repeat(np.arange(start.size), count)
    above = np.arange(below.size) - np.repeat(np.cumsum(count) - count, count) + low[below]
    root = _joined(start.size, above, below)
    first, label = np.unique(root, return_inverse=True)
    row, left, right = start // stride, start % stride, start % stride + end - start
    top = row[first]
    bottom, far = np.zeros(first.size, np.int64), np.zeros(first.size, np.int64)
    near = np.full(first.size, w)
    np.maximum.at(bottom, label, row)
    np.maximum.at(far, label, right)
    np.minimum.at(near, label, left)
    pixels = np.bincount(label, end - start).astype(np.int64)
    return np.column_stack([np.arange(1, first.size + 1), top, near, bottom - top + 1, far - near, pixels])


@functools.lru_cache(maxsize=None)
def _objects_udf():
    @F.arrow_udf("array<struct<object:int,top:int,left:int,height:int,width:int,pixels:bigint>>")
    def objects(arr: pa.Array) -> pa.Array:
        found = []
        for _, _, _, px in arrowio.image_rows(arr):
            if px is None or px.size == 0:
                found.append(np.empty((0, len(_FIELDS)), np.int64))
                continue
            grey = kernels.gray_from_bgr(px).astype(np.int64)
            found.append(find_objects(grey * grey.size > grey.sum()))
        rows = np.concatenate(found)
        fields = [pa.array(rows[:, i], pa.int64() if name == "pixels" else pa.int32())
                  for i, name in enumerate(_FIELDS)]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, _FIELDS))
    return objects


def bright_objects(image: Column | str) -> Column:
    """Array of an image's objects: areas of pixels strictly brighter than its mean grey value.

    Pixels that share a side belong together.  Each object has its number, bounding box and
    number of pixels.  Flat, null and malformed images have none.
    """
    return _objects_udf()(image_struct(image))


def count_objects(frames: DataFrame, key: str = "path") -> DataFrame:
    """One row per bright object of every image in ``frames`` (key, image); nothing is shuffled."""
    return frames.select(key, F.inline(bright_objects("image")))
