"""Image pyramids: each image as tiles at successively halved sizes.

A viewer that shows a part of an image at some zoom needs only the few tiles
that cover it.  Every level is computed from the whole level before it, so
tile borders never influence a value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.functions import arrowio
from tessera.functions.image import image_struct

TILE_SIDE = 32
# Tile pixels per output batch; an image and its levels can be much larger.
_BATCH_BYTES = 16 << 20


def halve(px: np.ndarray) -> np.ndarray:
    """Half the height and width, rounded up: means of 2×2 samples (fewer at odd edges), halves up."""
    h, w, c = px.shape
    padded = np.zeros((h + h % 2, w + w % 2, c), np.uint16)
    padded[:h, :w] = px
    total = padded[::2, ::2] + padded[1::2, ::2] + padded[::2, 1::2] + padded[1::2, 1::2]
    rows = np.minimum(2, h - np.arange(0, h, 2))
    columns = np.minimum(2, w - np.arange(0, w, 2))
    count = np.outer(rows, columns).astype(np.uint16)[:, :, None]
    return ((2 * total + count) // (2 * count)).astype(np.uint8)


def image_tiles(px: np.ndarray, side: int) -> Iterator[tuple]:
    """(level, tile_row, tile_col, pixels) of all levels, down to the first that fits into one tile."""
    level = 0
    while True:
        h, w = px.shape[:2]
        for y in range(0, h, side):
            for x in range(0, w, side):
                yield level, y // side, x // side, px[y:y + side, x:x + side]
        if h <= side and w <= side:
            return
        px, level = halve(px), level + 1


def tile_pyramid(frames: DataFrame, side: int = TILE_SIDE, key: str = "path") -> DataFrame:
    """One row per tile of every image in ``frames`` (key, image).

    Returns key, level, tile_row, tile_col, height, width and data.  Level 0 is the
    image itself; tiles at the far edges hold what is left.  Null, malformed and
    empty images have no tiles.  Nothing is shuffled, and the tiles of an image
    come in the order of their keys.
    """
    if side < 1:
        raise ValueError("side must be at least 1")
    names = [key, "level", "tile_row", "tile_col", "height", "width", "data"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(keys, tiles):
            level, row, column, pixels = zip(*tiles)
            return pa.RecordBatch.from_arrays(
                [keys, *[pa.array(x, pa.int32()) for x in (level, row, column, [t.shape[0] for t in pixels],
                                                           [t.shape[1] for t in pixels])],
                 arrowio.binary_array(list(pixels))], names)

        for batch in batches:
            owners, tiles, size = [], [], 0
            for i, (_, _, _, px) in enumerate(arrowio.image_rows(batch.column(1))):
                if px is None or px.size == 0:
                    continue
                for tile in image_tiles(px, side):
                    owners.append(i)
                    tiles.append(tile)
                    size += tile[3].size
                    if size >= _BATCH_BYTES:
                        yield table(batch.column(0).take(pa.array(owners)), tiles)
                        owners, tiles, size = [], [], 0
            if tiles:
                yield table(batch.column(0).take(pa.array(owners)), tiles)

    kind = frames.schema[key].dataType.simpleString()
    return frames.select(key, image_struct("image").alias("image")).mapInArrow(
        cut, f"`{key}` {kind}, level int, tile_row int, tile_col int, height int, width int, data binary")
