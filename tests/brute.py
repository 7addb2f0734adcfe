"""Plain-Python reference implementations, written straight from the definitions."""

from __future__ import annotations

import math


def clamp(p, n):
    return min(max(p, 0), n - 1)


def mirror(p, n):
    if n == 1:
        return 0
    q = abs(p) % (2 * n - 2)
    return q if q < n else 2 * n - 2 - q


def px(data, w, c, y, x, ch):
    return data[(y * w + x) * c + ch]


def median(data, h, w, c, k):
    r = k // 2
    out = bytearray(len(data))
    for y in range(h):
        for x in range(w):
            for ch in range(c):
                vals = sorted(px(data, w, c, clamp(y + dy, h), clamp(x + dx, w), ch)
                              for dy in range(-r, r + 1) for dx in range(-r, r + 1))
                out[(y * w + x) * c + ch] = vals[len(vals) // 2]
    return bytes(out)


def gray(data, h, w, c):
    if c == 1:
        return bytes(data)
    out = bytearray(h * w)
    for i in range(h * w):
        b, g, r = data[i * c], data[i * c + 1], data[i * c + 2]
        out[i] = (1868 * b + 9617 * g + 4899 * r + 8192) >> 14
    return bytes(out)


TAPS = {3: ((-1, 0, 1), (1, 2, 1)),
        5: ((-1, -2, 0, 2, 1), (1, 4, 6, 4, 1)),
        7: ((-1, -4, -5, 0, 5, 4, 1), (1, 6, 15, 20, 15, 6, 1))}


def sobel(g, h, w, k):
    d, s = TAPS[k]
    r = k // 2
    gx = bytearray(h * w)
    gy = bytearray(h * w)
    for y in range(h):
        for x in range(w):
            ax = ay = 0
            for dy in range(-r, r + 1):
                for dx in range(-r, r + 1):
                    v = g[mirror(y + dy, h) * w + mirror(x + dx, w)]
                    ax += d[dx + r] * s[dy + r] * v
                    ay += s[dx + r] * d[dy + r] * v
            gx[y * w + x] = min(max(ax, 0), 255)
            gy[y * w + x] = min(max(ay, 0), 255)
    return bytes(gx), bytes(gy)


def edges(g, h, w, k, t):
    gx, gy = sobel(g, h, w, k)
    return bytes(255 if gx[i] ** 2 + gy[i] ** 2 < t * t else 0 for i in range(h * w))


def blur(values, h, w, c, kx, ky):
    rx, ry = kx // 2, ky // 2
    out = [0.0] * len(values)
    for y in range(h):
        for x in range(w):
            for ch in range(c):
                s = 0.0
                for dy in range(-ry, ry + 1):
                    for dx in range(-rx, rx + 1):
                        s += values[(mirror(y + dy, h) * w + mirror(x + dx, w)) * c + ch]
                out[(y * w + x) * c + ch] = s / (kx * ky)
    return out


def cuts(n, blocks):
    e = [i * n // blocks for i in range(blocks + 1)]
    return [(i, e[i], e[i + 1]) for i in range(blocks) if e[i + 1] > e[i]]


def crop(data, w, c, y0, y1, x0, x1):
    out = bytearray()
    for y in range(y0, y1):
        out += bytes(data[(y * w + x0) * c:(y * w + x1) * c])
    return bytes(out)


def tiled(data, h, w, c, blocks, fn):
    """Apply fn(tile_bytes, th, tw) -> bytes to every tile alone and place results back."""
    result = {}
    for i, y0, y1 in cuts(h, blocks):
        for j, x0, x1 in cuts(w, blocks):
            result[(y0, y1, x0, x1)] = fn(crop(data, w, c, y0, y1, x0, x1), y1 - y0, x1 - x0)
    oc = None
    for (y0, y1, x0, x1), t in result.items():
        oc = len(t) // ((y1 - y0) * (x1 - x0))
        break
    out = bytearray(h * w * oc)
    for (y0, y1, x0, x1), t in result.items():
        tw = x1 - x0
        for y in range(y0, y1):
            out[(y * w + x0) * oc:(y * w + x1) * oc] = t[((y - y0) * tw) * oc:((y - y0) * tw + tw) * oc]
    return bytes(out)


def gaussian(size, sigma):
    c = size // 2
    g = [math.exp(-((y - c) ** 2 + (x - c) ** 2) / (2 * sigma * sigma)) for y in range(size) for x in range(size)]
    n = math.sqrt(sum(v * v for v in g))
    return [v / n for v in g]
