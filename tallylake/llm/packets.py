"""Serialize multiple integer arrays into one compressed value to avoid shuffling a row per token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
_RAW_ENCODING = 9


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays of non-negative integers.

    Each array is split into as few byte planes as its values need, least significant first. Planes are compressed
    separately because the high bytes are nearly constant and the low bytes nearly random. Unsigned 64-bit arrays are
    assumed to be incompressible hashes and are stored uncompressed.
    """
    header, planes = [len(arrays)], []
    for values in map(np.asarray, arrays):
        if values.dtype == np.uint64:
            header += [len(values), _RAW_ENCODING]
            planes.append(values.astype("<u8", copy=False).tobytes())
            continue
        values = values.view(np.uint64) if values.dtype == np.int64 else values
        max_value = int(values.max(initial=0))
        values, byte_width = (
            values.astype(np.min_scalar_type(max_value), copy=False),
            (max_value.bit_length() + 7) // 8,
        )
        compressed = [
            pa.compress((values >> 8 * i).astype(np.uint8), _CODEC, asbytes=True)
            for i in range(byte_width)
        ]
        header += [len(values), byte_width, *map(len, compressed)]
        planes += compressed
    return b"".join([np.array([len(header), *header], "<u4").tobytes(), *planes])


def unpack_arrays(packet: bytes, narrow: bool = False) -> list[np.ndarray]:
    """Deserialize the output of ``pack``, reinterpreting the values as signed 64-bit integers.

    If ``narrow`` is set, non-hash arrays use the smallest unsigned dtype that fits their values.
    """
    n_fields = int.from_bytes(packet[:4], "little")
    header = iter(np.frombuffer(packet, "<u4", n_fields, 4).tolist())
    offset = 4 * (n_fields + 1)
    arrays = []
    for _ in range(next(header)):
        length, byte_width = next(header), next(header)
        if byte_width == _RAW_ENCODING:
            arrays.append(np.frombuffer(packet, "<i8", length, offset).copy())
            offset += 8 * length
            continue
        values = np.zeros(length, np.min_scalar_type((1 << 8 * byte_width) - 1))
        for i in range(byte_width):
            plane = memoryview(packet)[offset : (offset := offset + next(header))]
            values |= (
                np.frombuffer(pa.decompress(plane, length, _CODEC), np.uint8).astype(
                    values.dtype
                )
                << 8 * i
            )
        arrays.append(values if narrow else values.astype(np.int64))
    return arrays
