"""Compact binary encodings for rows of small integers, to avoid shuffling mostly zero bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from supplyplan.llm.words import Ragged

# Below this size, the call and frame overhead outweighs the savings from compression.
MIN_COMPRESSION_BYTES = 256


def pack(numbers: Ragged) -> pa.BinaryArray:
    """Encode non-negative integers as LEB128 varints: seven bits per byte, low bits first, plus a continuation bit."""
    values = numbers.values
    offsets = np.pad(
        np.cumsum(1 + np.searchsorted(128 ** np.arange(1, 9), values, side="right")),
        (1, 0),
    )
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        packed[positions] = values & 127
        remaining = np.flatnonzero(values > 127)
        values = values[remaining] >> 7
        positions = positions[remaining]
        packed[positions] |= 128
        positions += 1
    return Ragged(packed, offsets[numbers.bounds]).to_binary()


def unpack(rows: pa.BinaryArray) -> Ragged:
    packed = Ragged.of_binary(rows, np.uint8)
    last_byte_idx = np.flatnonzero(packed.values < 128)
    values = packed.values[last_byte_idx].astype(np.int64)
    pending = np.arange(len(last_byte_idx))
    positions = last_byte_idx
    while len(pending):
        remaining = np.flatnonzero(packed.values[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
        values[pending] = values[pending] << 7 | packed.values[positions] & 127
    return Ragged(values, np.searchsorted(last_byte_idx, packed.bounds))


def pack_sorted(numbers: Ragged) -> pa.BinaryArray:
    """Delta-encode each row and ``pack`` the result. Rows must be sorted in ascending order."""
    deltas = np.diff(numbers.values, prepend=0)
    row_starts = numbers.bounds[:-1][numbers.sizes > 0]
    deltas[row_starts] = numbers.values[row_starts]
    return pack(Ragged(deltas, numbers.bounds))


def unpack_sorted(rows: pa.BinaryArray) -> Ragged:
    deltas = unpack(rows)
    prefix_sums = np.pad(np.cumsum(deltas.values), (1, 0))
    return Ragged(
        prefix_sums[1:] - np.repeat(prefix_sums[deltas.bounds[:-1]], deltas.sizes),
        deltas.bounds,
    )


def compress(rows: pa.BinaryArray) -> pa.BinaryArray:
    """Compress large values with zstd, since Spark's shuffle codec does no entropy coding.

    A one-byte prefix marks whether each value is compressed.
    """
    should_compress = pc.greater_equal(pc.binary_length(rows), MIN_COMPRESSION_BYTES)
    compressed = pa.array(
        [
            b"z" + zstandard.compress(row)
            for row in rows.filter(should_compress).to_pylist()
        ],
        pa.binary(),
    )
    return pc.replace_with_mask(
        pc.binary_join_element_wise(b"-", rows, b""), should_compress, compressed
    )


def decompress(rows: pa.BinaryArray) -> pa.BinaryArray:
    is_compressed = pc.starts_with(rows, "z")
    payloads = pc.binary_replace_slice(rows, 0, 1, "")
    decompressed = pa.array(
        map(zstandard.decompress, payloads.filter(is_compressed).to_pylist()),
        pa.binary(),
    )
    return pc.replace_with_mask(payloads, is_compressed, decompressed)
