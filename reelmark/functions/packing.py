"""Lossless downcasting, encoding and compression of numeric arrays, within and between Spark tasks."""

import struct
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

# Header of a compressed array: the three-character dtype string and the element count.
_HEADER_FORMAT = "<3sq"


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest of uint8, uint16 and int32 that is lossless and saves space, if any."""
    with np.errstate(invalid="ignore"):
        candidates = (
            values.astype(dtype)
            for dtype in ("u1", "u2", "i4")
            if np.dtype(dtype).itemsize < values.itemsize
        )
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def narrow_columns(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Concatenate record batches into one array per column, downcast with :func:`narrowed`."""
    chunks = defaultdict(list)
    for batch in batches:
        for name in batch.column_names:
            chunks[name].append(
                narrowed(batch[name].to_numpy(zero_copy_only=False, writable=True))
            )
    return {name: np.concatenate(chunks.pop(name)) for name in list(chunks)}


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and each input id's index into them."""
    order = np.argsort(ids)
    is_run_start = run_start_mask(ids[order])
    unique_ids = ids[order[is_run_start]]
    ranks = narrowed(np.cumsum(is_run_start, dtype=np.int32) - 1)
    codes = np.empty_like(ranks)
    codes[order] = ranks
    return unique_ids.astype(np.int64, copy=False), codes


def factorize_ids_by_block(
    ids: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique ids sorted by block and then id, their blocks, and each input id's index into them."""
    unique_ids, codes = factorize_ids(ids)
    block_by_code = np.empty(len(unique_ids), blocks.dtype)
    block_by_code[codes] = blocks
    order = np.argsort(block_by_code, kind="stable")
    return unique_ids[order], block_by_code[order], narrowed(np.argsort(order))[codes]


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with zstd, splitting it into byte planes first because high-order bytes vary little."""
    byte_planes = np.ravel(values).view(np.uint8).reshape(-1, values.itemsize).T
    codec = pa.Codec("zstd", compression_level=1)
    frames = (codec.compress(plane.tobytes()) for plane in byte_planes)
    return b"".join(
        [struct.pack(_HEADER_FORMAT, values.dtype.str.encode(), values.size), *frames]
    )


def decompress_array(compressed: pa.BinaryScalar) -> np.ndarray:
    """Decompress the output of :func:`compress_array` into a flat array."""
    data = compressed.as_buffer()
    dtype, count = struct.unpack_from(_HEADER_FORMAT, data)
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(
        pa.decompress(
            data[struct.calcsize(_HEADER_FORMAT) :], count * itemsize, "zstd"
        ),
        np.uint8,
    )
    return np.stack(byte_planes.reshape(itemsize, count), axis=1).ravel().view(dtype)


def decompress_and_concat(chunks: Sequence[pa.BinaryScalar], dtype: type) -> np.ndarray:
    """Decompress :func:`compress_array` chunks into a single array, one at a time to limit peak memory."""
    offsets = np.cumsum(
        [
            0,
            *(
                struct.unpack_from(_HEADER_FORMAT, chunk.as_buffer())[1]
                for chunk in chunks
            ),
        ]
    )
    values = np.empty(offsets[-1], dtype)
    for chunk, start, end in zip(chunks, offsets, offsets[1:]):
        values[start:end] = decompress_array(chunk)
    return values


def pack_arrays(arrays: Sequence[np.ndarray]) -> list[bytes]:
    """Compress flat arrays into a list of binary values that Spark can transfer in a single row."""
    return [compress_array(values) for values in arrays]


def unpack_arrays(packed: pa.ListScalar) -> list[np.ndarray]:
    """Decompress the output of :func:`pack_arrays` into a list of arrays."""
    return [decompress_array(values) for values in packed]
