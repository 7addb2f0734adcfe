"""Small made-up images for tests, built from a seeded generator."""

from __future__ import annotations

import random

from tessera import schema

MODES = {1: 0, 3: 16, 4: 24}


def make_image(rng: random.Random, h: int, w: int, c: int) -> bytes:
    # Flat blocks, gradients and specks so that medians and edges have work to do.
    out = bytearray()
    for y in range(h):
        for x in range(w):
            for ch in range(c):
                if rng.random() < 0.05:
                    out.append(rng.choice((0, 255)))
                else:
                    out.append((37 * (x // 3) + 53 * (y // 2) + 71 * ch) % 256)
    return bytes(out)


SIZES = [(1, 1, 3), (1, 5, 3), (5, 1, 3), (2, 2, 1), (3, 3, 4), (9, 13, 3), (16, 17, 1), (12, 10, 4), (20, 24, 3)]


def frames(spark, sizes=SIZES, seed=7, copies=True):
    rng = random.Random(seed)
    rows = []
    for i, (h, w, c) in enumerate(sizes):
        data = make_image(rng, h, w, c)
        rows.append((1000 + i, (f"file:///made/up/{i}.png", h, w, c, MODES[c], data)))
    if copies:
        rows.append(rows[-1])
        rows.append((5000, None))
        rows.append((5001, ("file:///made/up/bad.jpg", -1, -1, -1, -1, b"")))
    return spark.createDataFrame(rows, schema.IMAGE_FRAMES), rows
