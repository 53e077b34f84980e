"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 1-4 byte integers with separate control and data streams.

Each control byte stores the byte widths of four values, two bits each, least significant bits first.
The data stream stores the values in little-endian order. Separating the streams makes decoding branchless:
a lookup table maps each control byte to four widths, and their prefix sum gives each value's offset.
"""

from __future__ import annotations

import numpy as np

from streetdues.llm.arrays import lengths_to_offsets, ragged_range, row_sums

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_WIDTHS = ((np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3) + np.uint8(1)
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], "<u4")

Ragged = tuple[np.ndarray, np.ndarray]


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[Ragged, Ragged]:
    """Encode each row into control bytes and data bytes, zero-padding the row's last control byte."""
    codes = (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    widths = codes + np.uint8(1)
    counts = np.diff(offsets)
    data = (
        values.astype("<u4", copy=False)
        .view(np.uint8)
        .compress(_MASKS.take(widths).view(np.uint8) > 0)
    )
    quads = np.insert(codes, np.repeat(offsets[1:], -counts % 4), 0).reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    return (control, lengths_to_offsets(control_sizes(counts))), (
        data,
        lengths_to_offsets(row_sums(widths, offsets)),
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode concatenated control and data bytes, where ``counts`` is the number of values in each row."""
    padding = ragged_range(
        4 * lengths_to_offsets(control_sizes(counts))[:-1] + counts, -counts % 4
    )
    widths = np.delete(_WIDTHS.take(control, axis=0).ravel(), padding)
    offsets = lengths_to_offsets(widths)
    if offsets[-1] != len(data):
        raise ValueError(
            f"the control bytes describe {offsets[-1]} data bytes, but there are {len(data)}"
        )
    unaligned_words = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    )
    return unaligned_words[offsets[:-1]] & _MASKS.take(widths)


def control_sizes(counts: np.ndarray) -> np.ndarray:
    return (counts + 3) // 4
