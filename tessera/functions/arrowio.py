"""Zero-copy helpers between Arrow arrays and NumPy inside Arrow UDFs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _offsets(arr: pa.Array) -> np.ndarray:
    large = pa.types.is_large_binary(arr.type) or pa.types.is_large_string(arr.type) \
        or pa.types.is_large_list(arr.type)
    dtype = np.int64 if large else np.int32
    buf = arr.buffers()[1]
    return np.frombuffer(buf, dtype=dtype)[arr.offset:arr.offset + len(arr) + 1]


def binary_views(arr: pa.Array) -> list:
    """One read-only uint8 view per row of a binary array (None where null)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return []
    offs = _offsets(arr)
    data_buf = arr.buffers()[2]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    valid = arr.is_valid().to_numpy(zero_copy_only=False) if arr.null_count else None
    out = []
    for i in range(n):
        if valid is not None and not valid[i]:
            out.append(None)
        else:
            out.append(data[offs[i]:offs[i + 1]])
    return out


def double_list_views(arr: pa.Array) -> list:
    """One float64 view per row of a list<double> array (None where null).

    Null elements inside a list become NaN.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return []
    offs = _offsets(arr)
    values = arr.values
    if values.null_count:
        values = values.fill_null(float("nan"))
    flat = values.to_numpy(zero_copy_only=False)
    valid = arr.is_valid().to_numpy(zero_copy_only=False) if arr.null_count else None
    out = []
    for i in range(n):
        if valid is not None and not valid[i]:
            out.append(None)
        else:
            out.append(flat[offs[i]:offs[i + 1]])
    return out


def int_column(arr: pa.Array) -> np.ndarray:
    """Integer column as int64 NumPy (nulls become -1)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if arr.null_count:
        arr = arr.fill_null(-1)
    return arr.to_numpy(zero_copy_only=False).astype(np.int64)


def struct_fields(arr: pa.Array, *names: str):
    """Fields of a struct array, with the struct's own nulls pushed into each."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    return [arr.field(name) if not arr.null_count else _masked(arr, name) for name in names]


def _masked(arr: pa.StructArray, name: str) -> pa.Array:
    import pyarrow.compute as pc

    child = arr.field(name)
    return pc.if_else(arr.is_valid(), child, pa.nulls(len(arr), child.type))


def image_rows(arr: pa.Array) -> Iterator[tuple]:
    """(height, width, channels, HxWxC uint8 array or None) per row of an image struct."""
    h, w, c, data = struct_fields(arr, "height", "width", "nChannels", "data")
    hs, ws, cs = int_column(h), int_column(w), int_column(c)
    views = binary_views(data)
    for i in range(len(arr)):
        v = views[i]
        hi, wi, ci = int(hs[i]), int(ws[i]), int(cs[i])
        if v is None or hi < 0 or wi < 0 or ci < 1 or v.size != hi * wi * ci:
            yield hi, wi, ci, None
        else:
            yield hi, wi, ci, v.reshape(hi, wi, ci)


def binary_array(chunks: list) -> pa.Array:
    """Binary array from per-row NumPy uint8 arrays or bytes (None gives null)."""
    n = len(chunks)
    sizes = np.zeros(n, dtype=np.int64)
    mask = np.zeros(n, dtype=bool)
    parts = []
    for i, ch in enumerate(chunks):
        if ch is None:
            mask[i] = True
            continue
        b = np.frombuffer(ch, dtype=np.uint8) if isinstance(ch, (bytes, bytearray, memoryview)) \
            else np.ascontiguousarray(ch, dtype=np.uint8).reshape(-1)
        sizes[i] = b.size
        parts.append(b)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    data = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    validity = pa.array(~mask).buffers()[1] if mask.any() else None
    if offsets[-1] < 2**31:
        return pa.Array.from_buffers(pa.binary(), n, [validity, pa.py_buffer(offsets.astype(np.int32)),
                                                       pa.py_buffer(data)], null_count=int(mask.sum()))
    large = pa.Array.from_buffers(pa.large_binary(), n, [validity, pa.py_buffer(offsets),
                                                          pa.py_buffer(data)], null_count=int(mask.sum()))
    return large.cast(pa.binary())


def double_list_array(chunks: list) -> pa.Array:
    """list<double> array from per-row NumPy float arrays (None gives null)."""
    n = len(chunks)
    sizes = np.zeros(n, dtype=np.int64)
    mask = np.zeros(n, dtype=bool)
    parts = []
    for i, ch in enumerate(chunks):
        if ch is None:
            mask[i] = True
            continue
        a = np.asarray(ch, dtype=np.float64).reshape(-1)
        sizes[i] = a.size
        parts.append(a)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(sizes, out=offsets[1:])
    flat = pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat,
                                    mask=pa.array(mask) if mask.any() else None)
