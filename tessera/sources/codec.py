"""Decoding of landing files into 8-bit BGR pixels.

Decodable content is

* PNG: 8-bit, non-interlaced, colour type 0 (grey), 2 (RGB) or 6 (RGBA),
  every chunk complete with a correct CRC, ending with IEND;
* PGM: magic ``P5`` (binary) or ``P2`` (plain text), maxval 255 and exactly
  width·height samples; ``#`` starts a comment to the end of the line.

Everything else is undecodable; the file name plays no part.  The result is
always three channels in B, G, R order: grey repeats into all three, alpha
is dropped.  This is a per-file helper run inside an Arrow UDF; Spark
distributes the files.
"""

from __future__ import annotations

import re
import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour types accepted, with their bytes per pixel at bit depth 8.
PNG_BYTES_PER_PIXEL = {0: 1, 2: 3, 6: 4}

# Separators between PGM tokens: space, tab, LF, CR, vertical tab, form feed.
_PGM_SPACE = b" \t\n\r\x0b\x0c"
_PGM_COMMENT = re.compile(rb"#[^\n\r]*")
_PGM_TOKEN = re.compile(rb"[^ \t\n\r\x0b\x0c]+")
_DECIMAL = re.compile(rb"[0-9]+")


class Undecodable(ValueError):
    """Raised with a short reason when content cannot be decoded."""


def _unfilter(raw: bytes, height: int, width: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    if len(raw) != height * (stride + 1):
        raise Undecodable("png: wrong decompressed size")
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    filters = rows[:, 0]
    if filters.max() > 4:
        raise Undecodable("png: bad filter type")
    if filters.max() > 2:
        return _unfilter_diagonals(rows[:, 1:].reshape(height, width, bpp), filters).reshape(height, stride)
    data = rows[:, 1:].astype(np.int32)
    out = np.zeros((height, stride), dtype=np.int32)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        cur = data[y]
        if filters[y] == 1:
            cur = np.cumsum(cur.reshape(width, bpp), axis=0).reshape(-1) & 0xFF
        elif filters[y] == 2:
            cur = (cur + prev) & 0xFF
        out[y] = prev = cur
    return out.astype(np.uint8)


def _unfilter_diagonals(data: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Undo any mix of row filters, one anti-diagonal of pixels at a time.

    A pixel depends on its left, upper and upper-left neighbours only, so all
    pixels of an anti-diagonal are decoded together, in height + width steps.
    """
    height, width, bpp = data.shape
    wide = width + 1
    flat = np.zeros(((height + 1) * wide, bpp), dtype=np.int32)  # a row and a column of zeros in front
    source = data.reshape(-1, bpp)
    kind = filters.astype(np.int32)[:, None]
    for d in range(height + width - 1):
        top, bottom = max(0, d - width + 1), min(height - 1, d)
        n = bottom - top + 1
        at = (top + 1) * wide + d - top + 1  # one row further down is `width` places further on

        def line(start):
            return flat[start:start + (n - 1) * width + 1:width]

        left, up, corner = line(at - 1), line(at - wide), line(at - wide - 1)
        start = top * width + d - top
        raw = source[start::max(width - 1, 1)][:n] if width > 1 else source[start:start + n]
        f = kind[top:bottom + 1]
        toward = left + up - corner
        a, b, c = abs(toward - left), abs(toward - up), abs(toward - corner)
        paeth = np.where((a <= b) & (a <= c), left, np.where(b <= c, up, corner))
        guess = np.where(f == 4, paeth, np.where(f == 3, (left + up) >> 1, np.where(
            f == 2, up, np.where(f == 1, left, 0))))
        line(at)[:] = (raw + guess) & 0xFF
    return flat.reshape(height + 1, wide, bpp)[1:, 1:].astype(np.uint8)


def decode_png(buf: bytes) -> np.ndarray:
    """Decode PNG bytes into an H×W×C uint8 array in the file's channel order."""
    if not buf.startswith(PNG_SIGNATURE):
        raise Undecodable("png: bad signature")
    pos = len(PNG_SIGNATURE)
    header = None
    idat = []
    ended = False
    while pos < len(buf):
        if pos + 8 > len(buf):
            raise Undecodable("png: truncated chunk header")
        (length,) = struct.unpack(">I", buf[pos:pos + 4])
        ctype = buf[pos + 4:pos + 8]
        end = pos + 12 + length
        if end > len(buf):
            raise Undecodable("png: truncated chunk")
        body = buf[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", buf[pos + 8 + length:end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise Undecodable("png: bad checksum")
        if header is None and ctype != b"IHDR":
            raise Undecodable("png: IHDR is not first")
        if ctype == b"IHDR":
            if length != 13:
                raise Undecodable("png: bad IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
            break
        pos = end
    if header is None or not ended:
        raise Undecodable("png: truncated")
    width, height, depth, colour, compression, filtering, interlace = header
    if depth != 8 or colour not in PNG_BYTES_PER_PIXEL:
        raise Undecodable("png: unsupported colour type or bit depth")
    if interlace != 0 or compression != 0 or filtering != 0:
        raise Undecodable("png: unsupported interlace or compression")
    if width < 1 or height < 1:
        raise Undecodable("png: empty image")
    try:
        bpp = PNG_BYTES_PER_PIXEL[colour]
        size = height * (width * bpp + 1)
        # One byte more than the header promises is enough to see that there is too much.
        stream = zlib.decompressobj()
        raw = stream.decompress(b"".join(idat), size + 1)
        if len(raw) == size and not stream.eof and stream.decompress(stream.unconsumed_tail, 1):
            raise Undecodable("png: wrong decompressed size")
        if len(raw) == size and not stream.eof:
            raise Undecodable("png: corrupt image data")
    except (zlib.error, OverflowError, MemoryError) as exc:
        raise Undecodable("png: corrupt image data") from exc
    return _unfilter(raw, height, width, bpp).reshape(height, width, bpp)


def _pgm_header(buf: bytes, count: int):
    """Read ``count`` header tokens, skipping comments; return tokens and end offset."""
    tokens = []
    pos = 0
    n = len(buf)
    while len(tokens) < count:
        while pos < n and (buf[pos] in _PGM_SPACE or buf[pos] == 0x23):
            if buf[pos] == 0x23:
                while pos < n and buf[pos] not in b"\n\r":
                    pos += 1
            else:
                pos += 1
        start = pos
        while pos < n and buf[pos] not in _PGM_SPACE and buf[pos] != 0x23:
            pos += 1
        if start == pos:
            raise Undecodable("pgm: truncated header")
        tokens.append(buf[start:pos])
    return tokens, pos


def _pgm_size(tokens) -> tuple[int, int]:
    for t in tokens[1:4]:
        if not _DECIMAL.fullmatch(t):
            raise Undecodable("pgm: header value is not a decimal integer")
        if len(t.lstrip(b"0")) > 9:
            raise Undecodable("pgm: header value is too large")
    width, height, maxval = (int(t) for t in tokens[1:4])
    if width < 1 or height < 1:
        raise Undecodable("pgm: empty image")
    if maxval != 255:
        raise Undecodable("pgm: maxval is not 255")
    return width, height


def decode_pgm_binary(buf: bytes) -> np.ndarray:
    tokens, pos = _pgm_header(buf, 4)
    if tokens[0] != b"P5":
        raise Undecodable("pgm: bad magic")
    width, height = _pgm_size(tokens)
    if pos >= len(buf) or buf[pos] not in _PGM_SPACE:
        raise Undecodable("pgm: truncated header")
    pixels = buf[pos + 1:]
    if len(pixels) != width * height:
        raise Undecodable("pgm: wrong number of samples")
    return np.frombuffer(pixels, dtype=np.uint8).reshape(height, width, 1)


def parse_pgm_text(buf: bytes) -> np.ndarray:
    """Parse a plain (P2) PGM file into an H×W×1 uint8 array."""
    tokens = _PGM_TOKEN.findall(_PGM_COMMENT.sub(b"", buf))
    if not tokens or tokens[0] != b"P2":
        raise Undecodable("pgm: bad magic")
    if len(tokens) < 4:
        raise Undecodable("pgm: truncated header")
    width, height = _pgm_size(tokens)
    samples = tokens[4:]
    if len(samples) != width * height:
        raise Undecodable("pgm: wrong number of samples")
    digits = [t.lstrip(b"0") or b"0" for t in samples]
    if not b"".join(samples).isdigit() or max(map(len, digits)) > 3:
        raise Undecodable("pgm: sample out of range")
    values = np.array(digits, "S3").astype(np.int64)
    if values.max() > 255:
        raise Undecodable("pgm: sample out of range")
    return values.astype(np.uint8).reshape(height, width, 1)


def decode_to_bgr(buf: bytes | None) -> np.ndarray:
    """Decode file content into an H×W×3 uint8 BGR array, or raise Undecodable."""
    if not buf:
        raise Undecodable("empty file")
    if buf.startswith(PNG_SIGNATURE):
        px = decode_png(buf)
        if px.shape[2] == 1:
            return np.repeat(px, 3, axis=2)
        return np.ascontiguousarray(px[:, :, 2::-1])
    if buf.startswith(b"P5"):
        return np.repeat(decode_pgm_binary(buf), 3, axis=2)
    if buf.startswith(b"P2"):
        return np.repeat(parse_pgm_text(buf), 3, axis=2)
    raise Undecodable("unknown format")
