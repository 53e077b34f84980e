"""NumPy views of Arrow batches for vectorised text processing.

A ragged array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20

# Lowercases A-Z and maps ASCII whitespace to a space.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def from_binary(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ragged array view of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Convert a ragged array to a binary or string column."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def append_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", suffix)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of the texts as a ragged array."""
    joined = str(from_binary(texts)[0].data, "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def all_characters() -> np.ndarray:
    """Return every code point as a single-character string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned integers to well-distributed 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace, with A-Z lowercased and one space after every word.

    ``bounds`` holds each word's byte offset in ``data``, and ``of_text`` holds each text's word offset.
    """

    data: np.ndarray
    bounds: np.ndarray
    of_text: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        raw, text_offsets = from_binary(append_suffix(texts, " "))
        normalized = np.frombuffer(
            raw.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = normalized != SPACE
        keep_mask = in_word.copy()
        keep_mask[1:] |= in_word[:-1]
        data = normalized[keep_mask]
        word_offsets = np.concatenate(([0], np.flatnonzero(data == SPACE) + 1))
        text_offsets = text_offsets - np.searchsorted(
            np.flatnonzero(~keep_mask), text_offsets
        )
        return cls(data, word_offsets, np.searchsorted(word_offsets, text_offsets))

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = to_binary(self.data, self.bounds, pa.string()).dictionary_encode()
        return pc.ascii_rtrim(encoded.dictionary, " "), encoded.indices.to_numpy()
