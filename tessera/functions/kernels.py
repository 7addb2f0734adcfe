"""NumPy pixel kernels.

These run inside Arrow-batched UDFs on the executors, one image (or tile) at
a time.  They never see more than one image, so their memory is bounded by
the image size; the median works in row strips, so that its window counts stay
below a fixed budget whatever the image size.

Border rules:

* ``clamp``  -- an index below 0 becomes 0, one above n-1 becomes n-1
  (the edge pixel repeats).  Used by the median filter.
* ``mirror`` -- reflect without repeating the edge pixel, periodically for
  radii larger than the side:  m(p, n) = 0 if n == 1, else
  q = |p| mod (2n-2), m = q if q < n else 2n-2-q.  Used by blur and Sobel.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Samples in one strip of the median filter; its counts then stay in the processor's cache.
_MEDIAN_STRIP = 1 << 17

# Sobel taps for kernel sizes 3, 5 and 7: derivative taps, then smoothing taps.
SOBEL_TAPS = {
    3: ((-1, 0, 1), (1, 2, 1)),
    5: ((-1, -2, 0, 2, 1), (1, 4, 6, 4, 1)),
    7: ((-1, -4, -5, 0, 5, 4, 1), (1, 6, 15, 20, 15, 6, 1)),
}

# Fixed-point grey weights (14-bit) for B, G and R, plus the rounding term.
GRAY_WEIGHTS_BGR = (1868, 9617, 4899)
GRAY_ROUND = 8192
GRAY_SHIFT = 14

# Luminance weights for R, G and B of float rasters.
LUMA_WEIGHTS_RGB = (0.299, 0.587, 0.114)


def clamp_index(n: int, r: int) -> np.ndarray:
    """Source index for positions -r .. n-1+r under the clamp rule."""
    return np.clip(np.arange(-r, n + r), 0, n - 1)


def mirror_index(n: int, r: int) -> np.ndarray:
    """Source index for positions -r .. n-1+r under the mirror rule."""
    p = np.arange(-r, n + r)
    if n == 1:
        return np.zeros_like(p)
    period = 2 * n - 2
    q = np.abs(p) % period
    return np.where(q < n, q, period - q)


# Compare-exchange pairs of a 9-input selection network whose middle output
# (index 4) is the median (the well-known 19-comparison network).
_MEDIAN9_NETWORK = ((1, 2), (4, 5), (7, 8), (0, 1), (3, 4), (6, 7), (1, 2), (4, 5), (7, 8),
                    (0, 3), (5, 8), (4, 7), (3, 6), (1, 4), (2, 5), (4, 7), (4, 2), (6, 4), (4, 2))


def _median3(padded: np.ndarray, h: int, w: int) -> np.ndarray:
    """3×3 median of a padded image with 19 element-wise min/max steps."""
    p = [padded[dy:dy + h, dx:dx + w] for dy in range(3) for dx in range(3)]
    for a, b in _MEDIAN9_NETWORK:
        lo = np.minimum(p[a], p[b])
        p[b] = np.maximum(p[a], p[b])
        p[a] = lo
    return np.ascontiguousarray(p[4])


def _span(n: int, lo: int, hi: int, r: int, rule) -> np.ndarray:
    """Source index for output positions lo .. n-1-hi widened by r, under a border rule."""
    idx = rule(n, r)
    return idx[lo:len(idx) - hi]


def _window_sums(a: np.ndarray, k: int, step: int, axis: int) -> np.ndarray:
    """Sums of ``k`` values that lie ``step`` apart along ``axis`` (1 or 2), in about 2·log2(k) additions."""
    length = a.shape[axis] - (k - 1) * step

    def part(x, start, size):
        return x[:, start:start + size] if axis == 1 else x[:, :, start:start + size]

    total, done, width = None, 0, 1
    while width <= k:
        if k & width:
            piece = part(a, done * step, length)
            total = piece if total is None else total + piece
            done += width
        if 2 * width <= k:
            size = a.shape[axis] - width * step
            a = part(a, 0, size) + part(a, width * step, size)
        width *= 2
    return total


def _median_by_levels(padded: np.ndarray, k: int, channels: int) -> np.ndarray:
    """k×k median of rows of interleaved samples.

    The median reaches a level where more than half of the window does.  So each level that
    occurs needs one comparison and one window count, whose cost hardly depends on k.
    """
    count_type = np.uint8 if k * k < 1 << 8 else np.uint16 if k * k < 1 << 16 else np.uint32
    height, width = padded.shape[0] - k + 1, padded.shape[1] - (k - 1) * channels
    out = np.empty((height, width), np.uint8)
    rows = max(k, _MEDIAN_STRIP // padded.shape[1])
    for y in range(0, height, rows):
        strip = padded[y:y + rows + k - 1]
        levels = np.flatnonzero(np.bincount(strip.ravel(), minlength=256)).astype(np.uint8)
        reached = np.zeros((strip.shape[0] - k + 1, width), np.uint8)
        some = max(1, _MEDIAN_STRIP // strip.size)  # levels of a small strip go together
        for at in range(1, levels.size, some):
            above = (strip >= levels[at:at + some, None, None]).astype(count_type)
            counts = _window_sums(_window_sums(above, k, 1, 1), k, channels, 2)
            reached += np.add.reduce(counts > k * k // 2, axis=0, dtype=np.uint8)
        out[y:y + rows] = levels[reached]
    return out


def median_filter(img: np.ndarray, k: int, core=None) -> np.ndarray:
    """k×k median of every channel of an H×W×C uint8 image, clamp border.

    With ``core = (top, bottom, left, right)`` only the outputs inside that
    margin are computed (a tile's core), the margin serving as input only.
    """
    if k % 2 != 1 or k < 1:
        raise ValueError(f"median window must be odd and positive, got {k}")
    h, w, c = img.shape
    top, bottom, left, right = core or (0, 0, 0, 0)
    if k == 1 or h == 0 or w == 0:
        return img[top:h - bottom, left:w - right].copy()
    r = k // 2
    padded = img[_span(h, top, bottom, r, clamp_index)][:, _span(w, left, right, r, clamp_index)]
    h, w = h - top - bottom, w - left - right
    if k == 3:
        return _median3(padded, h, w)
    return _median_by_levels(padded.reshape(padded.shape[0], -1), k, c).reshape(h, w, c)


def _correlate_separable(padded: np.ndarray, taps_x, taps_y, h: int, w: int) -> np.ndarray:
    """Correlate a padded 2-D array with the outer product taps_y ⊗ taps_x."""
    acc_x = np.zeros((padded.shape[0], w), dtype=padded.dtype)
    for j, t in enumerate(taps_x):
        if t:
            acc_x += t * padded[:, j:j + w]
    out = np.zeros((h, w), dtype=padded.dtype)
    for i, t in enumerate(taps_y):
        if t:
            out += t * acc_x[i:i + h]
    return out


def sobel_gradients(gray: np.ndarray, k: int = 3, core=None):
    """Clamped Sobel gradients (gx, gy) of an H×W uint8 image, mirror border.

    A correlation (no kernel flip, no scaling): gx applies the derivative taps
    along x and the smoothing taps along y, gy the reverse.  Both are clamped
    to 0..255, so negative gradients become 0.  ``core`` restricts the
    outputs as in ``median_filter``.
    """
    if k not in SOBEL_TAPS:
        raise ValueError(f"Sobel kernel size must be one of {sorted(SOBEL_TAPS)}, got {k}")
    deriv, smooth = SOBEL_TAPS[k]
    h, w = gray.shape
    top, bottom, left, right = core or (0, 0, 0, 0)
    r = k // 2
    padded = gray[_span(h, top, bottom, r, mirror_index)][:, _span(w, left, right, r, mirror_index)]
    padded = padded.astype(np.int32)
    h, w = h - top - bottom, w - left - right
    gx = _correlate_separable(padded, deriv, smooth, h, w)
    gy = _correlate_separable(padded, smooth, deriv, h, w)
    return (np.clip(gx, 0, 255).astype(np.uint8), np.clip(gy, 0, 255).astype(np.uint8))


def edge_map(gray: np.ndarray, k: int = 3, threshold: int = 50, core=None) -> np.ndarray:
    """255 where the clamped Sobel magnitude is below ``threshold``, else 0."""
    gx, gy = sobel_gradients(gray, k, core)
    gx = gx.astype(np.int64)
    gy = gy.astype(np.int64)
    mag2 = gx * gx + gy * gy
    return np.where(mag2 < int(threshold) ** 2, 255, 0).astype(np.uint8)


def box_blur(img: np.ndarray, kx: int = 5, ky: int = 5) -> np.ndarray:
    """Unweighted kx×ky window mean of every channel of an H×W×C float image."""
    if kx % 2 != 1 or ky % 2 != 1:
        raise ValueError("blur window sides must be odd")
    h, w, c = img.shape
    rx, ry = kx // 2, ky // 2
    padded = img[mirror_index(h, ry)][:, mirror_index(w, rx)].astype(np.float64)
    acc_x = np.zeros((padded.shape[0], w, c), dtype=np.float64)
    for j in range(kx):
        acc_x += padded[:, j:j + w]
    out = np.zeros((h, w, c), dtype=np.float64)
    for i in range(ky):
        out += acc_x[i:i + h]
    return out / float(kx * ky)


def gray_from_bgr(img: np.ndarray) -> np.ndarray:
    """8-bit grey of an H×W×C uint8 image: fixed-point weights, alpha ignored."""
    if img.shape[2] == 1:
        return img[:, :, 0].copy()
    b = img[:, :, 0].astype(np.int32)
    g = img[:, :, 1].astype(np.int32)
    r = img[:, :, 2].astype(np.int32)
    wb, wg, wr = GRAY_WEIGHTS_BGR
    return ((wb * b + wg * g + wr * r + GRAY_ROUND) >> GRAY_SHIFT).astype(np.uint8)


def raster_from_bgr(img: np.ndarray) -> np.ndarray:
    """Float RGB raster (H×W×3, values v/255) of an 8-bit BGR, BGRA or grey image."""
    if img.shape[2] == 1:
        rgb = np.repeat(img, 3, axis=2)
    else:
        rgb = img[:, :, 2::-1]
    return rgb.astype(np.float64) / 255.0


def luma(values: np.ndarray, channels: int) -> np.ndarray:
    """Unrounded luminance of interleaved float RGB values; grey passes through."""
    if channels == 1:
        return values.astype(np.float64, copy=False)
    px = values.reshape(-1, channels)
    wr, wg, wb = LUMA_WEIGHTS_RGB
    return wr * px[:, 0] + wg * px[:, 1] + wb * px[:, 2]


def tile_cuts(n: int, blocks: int) -> list[tuple[int, int]]:
    """Non-empty [start, stop) spans cutting n at i·n div blocks, i = 0..blocks."""
    edges = [i * n // blocks for i in range(blocks + 1)]
    return [(i, edges[i], edges[i + 1]) for i in range(blocks) if edges[i + 1] > edges[i]]


def split_image(px: np.ndarray, blocks: int, halo: int = 0):
    """Tiles of an H×W×C image: (i, j, y0, x0, height, width, pads, view) per non-empty cell.

    ``pads`` is (top, bottom, left, right), each at most ``halo`` and stopping
    at the image border; ``view`` holds the core plus its pads.
    """
    h, w = px.shape[:2]
    for i, y0, y1 in tile_cuts(h, blocks):
        pt, pb = min(halo, y0), min(halo, h - y1)
        for j, x0, x1 in tile_cuts(w, blocks):
            pl, pr = min(halo, x0), min(halo, w - x1)
            yield i, j, y0, x0, y1 - y0, x1 - x0, (pt, pb, pl, pr), px[y0 - pt:y1 + pb, x0 - pl:x1 + pr]


def gaussian_window(size: int = 64, sigma: float = 10.0) -> np.ndarray:
    """Unit-L2-norm Gaussian window centred on pixel size div 2, flattened row-major."""
    c = size // 2
    y, x = np.mgrid[0:size, 0:size]
    g = np.exp(-((y - c) ** 2 + (x - c) ** 2) / (2.0 * sigma * sigma))
    return (g / np.sqrt(np.sum(g * g))).reshape(-1)


def grid_offsets(extent: int, size: int, grid: int) -> list[int]:
    """Patch origins (extent-size)·i div grid for i = 0..grid-1."""
    return [(extent - size) * i // grid for i in range(grid)]


def extract_patches(gray: np.ndarray, size: int = 64, grid: tuple[int, int] = (10, 10)):
    """Grid patches of an H×W float image.

    Returns (xs, ys, patches) where patches has shape (gx*gy, size*size),
    ordered by grid_x then grid_y, each flattened row-major.
    """
    h, w = gray.shape
    xs = grid_offsets(w, size, grid[0])
    ys = grid_offsets(h, size, grid[1])
    win = sliding_window_view(gray, (size, size))
    sel = win[np.asarray(ys)][:, np.asarray(xs)]  # (gy, gx, size, size)
    patches = np.ascontiguousarray(sel.transpose(1, 0, 2, 3)).reshape(len(xs) * len(ys), size * size)
    return xs, ys, patches
