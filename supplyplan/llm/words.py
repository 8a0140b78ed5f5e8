"""Arrow batches of texts as flat arrays of 64-bit word hashes, for use inside tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in pieces of about this size, which bounds memory and stays in the CPU's cache.
CHUNK_BYTES = 2**19

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes) -> bytes:
    """A byte translation that lower-cases A-Z and turns the separators into spaces."""
    return bytes(
        ord(" ") if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Words as runs of anything but ASCII white space, and as runs of letters, digits and non-ASCII signs.
NON_SPACE = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
LETTERS = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths, laid end to end: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    @classmethod
    def of_binary(cls, rows: pa.Array, dtype: type) -> "Ragged":
        """The bytes of strings or binary values without nulls, read as numbers. Nothing is copied."""
        bounds = _byte_offsets(rows)
        values = np.frombuffer(
            memoryview(rows.buffers()[2] or b"")[bounds[0] : bounds[-1]], dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, places, side="right") - 1

    def reduce(
        self, operation: np.ufunc, values: np.ndarray, empty: int = 0
    ) -> np.ndarray:
        """Reduce an array that is laid out like the values to one number per row."""
        filled = np.flatnonzero(self.sizes)
        result = np.full(len(self), empty, values.dtype)
        result[filled] = operation.reduceat(values, self.bounds[filled])
        return result

    def where(self, wanted: np.ndarray) -> "Ragged":
        """The same rows with only the wanted values."""
        kept = np.flatnonzero(wanted)
        return Ragged(self.values[kept], np.searchsorted(kept, self.bounds))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Rows of bytes as binary values."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + size)`` for every start and size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs that weigh less than ``limit`` without their last item."""
    run = (np.cumsum(weights) - weights) // limit
    cuts = [*np.flatnonzero(np.diff(run, prepend=-1)), len(weights)]
    return map(slice, cuts, cuts[1:])


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes."""
    return chunk_by_weight(np.diff(_byte_offsets(texts)) + 1, limit)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit integers in which every bit affects every other."""
    mixed = values.view(np.uint64) ^ (values.view(np.uint64) >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def translate_bytes(texts: pa.Array, alphabet: bytes) -> Ragged:
    """The UTF-8 bytes of each text under an alphabet, followed by one space. Null is empty."""
    texts = texts.fill_null("")
    bounds = _byte_offsets(texts)
    raw = bytes(memoryview(texts.buffers()[2] or b"")[bounds[0] : bounds[-1]])
    bounds = bounds - bounds[0]
    spaced = np.insert(
        np.frombuffer(raw.translate(alphabet), np.uint8), bounds[1:], ord(" ")
    )
    return Ragged(spaced, bounds + np.arange(len(bounds)))


def hash_words(texts: pa.Array | Sequence[str], alphabet: bytes) -> Ragged:
    """A hash of every word of each text. All bytes of a word count, eight at a time."""
    text = translate_bytes(
        texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), alphabet
    )
    edges = np.flatnonzero(np.diff(text.values != ord(" "), prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    padded = np.concatenate((text.values, np.zeros(8, np.uint8)))
    eight_bytes = np.ndarray(len(text.values), "<u8", padded, strides=(1,))

    def chunks(places: np.ndarray, left: np.ndarray) -> np.ndarray:
        left = left.astype(np.uint64)
        surplus_bits = np.uint64(64) - np.uint64(8) * np.minimum(left, np.uint64(8))
        return mix64((eight_bytes[places] << surplus_bits) + left * HASH_MULTIPLIER)

    hashes = chunks(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) // 8
    tails = Ragged.of_sizes(8 * concat_ranges(np.ones_like(counts), counts), counts)
    word = longer[tails.rows]
    hashes[longer] += tails.reduce(
        np.add, chunks(starts[word] + tails.values, lengths[word] - tails.values)
    )
    return Ragged(hashes, np.searchsorted(starts, text.bounds))


def _byte_offsets(texts: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width, texts.offset + len(texts) + 1)
    return offsets[texts.offset :].astype(np.int64)
