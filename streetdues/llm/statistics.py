"""Language-agnostic, document-level text statistics for quality classification."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from streetdues.llm.arrays import (
    TokenizedTexts,
    all_characters,
    code_points,
    row_indices,
    row_sums,
)

_SYMBOL, _LOWER, _UPPER, _DIGIT, _BLANK, _STOP, _PAUSE = _KINDS = range(7)

STATISTIC_NAMES = (
    "log_length",
    "symbol_share",
    "lower_share",
    "upper_share",
    "digit_share",
    "blank_share",
    "full_stop_share",
    "comma_share",
    "log_word_length",
    "short_word_share",
    "letterless_word_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_line_share",
    "compressed_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``STATISTIC_NAMES``.

    Ratios with a zero denominator are 0.
    """
    columns = [
        *_compute_character_statistics(texts),
        *_compute_word_statistics(texts),
        _duplicate_line_ratio(texts),
        _compression_ratio(texts),
    ]
    return np.column_stack(columns)


def _compute_character_statistics(texts: pa.Array) -> list[np.ndarray]:
    characters, offsets = code_points(texts)
    bin_indices = row_indices(offsets) * len(
        _KINDS
    ) + _build_character_class_table().take(characters)
    counts = np.bincount(bin_indices, minlength=len(texts) * len(_KINDS)).reshape(
        len(texts), -1
    )
    return [np.log1p(np.diff(offsets)), *_safe_ratio(counts.T, np.diff(offsets))]


def _compute_word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts.split(texts)
    vocabulary, word_ids = words.numbered()
    lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    has_letter = pc.match_substring_regex(vocabulary, r"\p{L}").to_numpy(
        zero_copy_only=False
    )[word_ids]
    text_word_keys = row_indices(words.of_text) << 32 | word_ids

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(row_sums(values, words.of_text), np.diff(words.of_text))

    return [
        np.log1p(mean_per_text(lengths)),
        mean_per_text(has_letter & (lengths <= 3)),
        mean_per_text(~has_letter),
        mean_per_text(_equals_previous(np.sort(text_word_keys))),
        mean_per_text(_equals_previous(text_word_keys)),
    ]


def _duplicate_line_ratio(texts: pa.Array) -> np.ndarray:
    """Return the fraction of bytes in lines that duplicate an earlier line of the same text."""
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    encoded = lines.flatten().dictionary_encode()
    text_line_keys = np.sort(row_indices(offsets) << 32 | encoded.indices.to_numpy())
    sizes = pc.binary_length(encoded.dictionary).to_numpy()[text_line_keys & 0xFFFFFFFF]
    return _safe_ratio(
        row_sums(sizes * _equals_previous(text_line_keys), offsets),
        row_sums(sizes, offsets),
    )


def _compression_ratio(texts: pa.Array) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=1).compress
    sizes = pc.binary_length(texts).to_numpy()
    return _safe_ratio(
        np.minimum([len(compress(text.as_buffer())) for text in texts], sizes), sizes
    )


def _equals_previous(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=-1) == 0


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


@cache
def _build_character_class_table() -> np.ndarray:
    characters = all_characters()
    table = np.full(len(characters), _SYMBOL, np.uint8)
    table[np.strings.isalpha(characters)] = _LOWER
    table[np.strings.isupper(characters)] = _UPPER
    table[np.strings.isdigit(characters)] = _DIGIT
    table[np.strings.isspace(characters)] = _BLANK
    table[[*map(ord, ".。।")]] = _STOP
    table[[*map(ord, ",;，、،")]] = _PAUSE
    return table
