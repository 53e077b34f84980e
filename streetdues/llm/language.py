"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text. With ``c``
phrases against a reference of ``m`` bytes, encoding the text costs about ``c * log2(m)`` bits, and the
language with the lowest cost is predicted. The logarithm makes references of different sizes comparable.

Longest matches are found with a suffix automaton per reference. Texts are normalized to lowercase
letters and single spaces, encoded as UTF-8, and parsed in full. A new phrase starts every ``WINDOW`` bytes
for every language, so automaton transitions can be vectorized across all windows in a batch.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    substring,
    xxhash64,
)

from streetdues.llm.arrays import (
    SPACE,
    all_characters,
    lengths_to_offsets,
    code_points,
    append_suffix,
    row_sums,
)
from streetdues.llm.tasks import of_text, sanitize_text, get_cached_model
from streetdues.operators.ranking import top_n_per_key

UNDETERMINED = "und"
WINDOW = 512
PASSAGES = 600
PASSAGE_CHARS = 128
MIN_SCORE = 0.5

_LETTER = r"\p{L}"
_WINDOW_BATCH_SIZE = 2048

# Pads the last window of a text without changing the automaton state or the phrase count.
_PADDING = 0

# Cost difference, in bits, that halves a language's odds. A phrase costs about 16 bits.
_BITS_PER_HALVING = 8.0

# Baseline cost for a language not seen in training: the uncompressed size of the text.
_UNKNOWN_BITS_PER_BYTE = 8


@dataclass(frozen=True)
class LanguageModel:
    """One reference text per language, sorted by language name."""

    languages: tuple[str, ...]
    references: tuple[bytes, ...]

    def identify(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, its ``score`` from 0 to 1, and ``bits_per_byte`` in that language.

        The score is the predicted language's odds, normalized over all languages plus an unknown-language
        baseline. Ties go to the first language by name. Texts that are null or have no letters get ``und``,
        score 0 and null ``bits_per_byte``, as do all texts if the model has no languages.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        result_ddl = "lang_pred string, score double, bits_per_byte double"
        return of_text(
            spark,
            lambda texts: _identify_batch(broadcast_model.value, texts),
            result_ddl,
            text,
            _WINDOW_BATCH_SIZE * WINDOW,
        )


def train_language_model(
    labelled: DataFrame, passages: int = PASSAGES, passage_chars: int = PASSAGE_CHARS
) -> LanguageModel:
    """Build reference texts from rows of ``text`` and ``lang``, skipping rows with no label or no letters.

    The sample is bounded: up to ``passages`` distinct texts per language each contribute ``passage_chars``
    characters. Both the texts and the offsets are chosen by hash, so duplicates count once.
    """
    candidates = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    candidates = candidates.select(
        "lang",
        sanitize_text().alias("text"),
        (xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    # Shuffle only the lowest hashes, so each task's input is bounded regardless of the number of upstream tasks.
    lang_counts = (
        candidates.groupBy("lang").agg(approx_count_distinct("draw")).collect()
    )
    thresholds = create_map(
        *(
            lit(item)
            for lang, count in lang_counts
            for item in (lang, (2 * passages + 64) / count)
        )
    )
    prefiltered = candidates.filter(
        col("draw") <= thresholds.cast("map<string, double>")[col("lang")]
    )
    start = (
        pmod(xxhash64("draw"), greatest(length("text") - passage_chars + 1, lit(1))) + 1
    )
    excerpts = prefiltered.select(
        "lang",
        "draw",
        substring("text", start.cast("int"), passage_chars).alias("passage"),
    )
    sample = top_n_per_key(
        excerpts.distinct(), ["lang"], [col("draw"), col("passage")], passages, "place"
    )
    by_language = sorted(
        sample.groupBy("lang").agg(sort_array(collect_set("passage"))).collect()
    )
    references = _normalize_letters(
        pa.array([" ".join(texts) for _, texts in by_language], pa.string())
    )
    return LanguageModel(
        tuple(language for language, _ in by_language), tuple(references)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageModel.identify`` fields for every row, including null ids and duplicates.

    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    predictions = documents.select(
        "doc_id", model.identify(documents.sparkSession).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows identified as a known language with a score of at least ``min_score``, preserving all columns.

    If the model has no languages, texts cannot be scored and every text containing a letter is kept.
    """
    if not model.languages:
        return documents.filter(sanitize_text().rlike(_LETTER))
    prediction = model.identify(documents.sparkSession)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


class PhraseCounter:
    """Transition table for a reference's suffix automaton, where a failed match starts the next phrase."""

    def __init__(self, reference: bytes) -> None:
        # Column 0 is for padding and column 1 is for all bytes absent from the reference.
        alphabet = sorted(set(reference))
        self._column = np.ones(256, np.uint8)
        self._column[alphabet] = 2 + np.arange(len(alphabet))
        self._column[_PADDING] = 0
        transitions = suffix_automaton(
            self._column[np.frombuffer(reference, np.uint8)].tolist(), len(alphabet) + 2
        )
        starts_phrase = transitions == 0
        starts_phrase[0] = True
        np.copyto(transitions, transitions[0].copy(), where=starts_phrase)
        transitions[:, 0], starts_phrase[:, 0] = np.arange(len(transitions)), False
        # Each entry is twice the next state's row offset, plus one if the byte starts a phrase.
        transitions *= 2 * transitions.shape[1]
        transitions += starts_phrase
        self._table = transitions.ravel()

    def count(self, windows: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        entry, phrase_counts = np.zeros((2, windows.shape[1]), np.int32)
        for columns in self._column.take(windows):
            entry = self._table.take((entry >> 1) + columns)
            phrase_counts += entry & 1
        return phrase_counts


def suffix_automaton(symbols: list[int], n_symbols: int) -> np.ndarray:
    """Build the transition table (Blumer et al., 1985). State 0 is the initial state; a 0 entry means no transition."""
    transitions = np.zeros((2 * len(symbols) + 1, n_symbols), np.int32)
    suffix_link, max_length, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(suffix_link)
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and not transitions[state, symbol]:
            transitions[state, symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = int(transitions[state, symbol])
        if max_length[target] > max_length[state] + 1:
            clone = len(suffix_link)
            transitions[clone] = transitions[target]
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[last] = suffix_link[target] = clone
            while state >= 0 and transitions[state, symbol] == target:
                transitions[state, symbol] = clone
                state = suffix_link[state]
    return transitions[: len(suffix_link)].copy()


def count_phrases(texts: list[bytes], counters: list[PhraseCounter]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per reference."""
    n_windows = np.array([math.ceil(len(text) / WINDOW) for text in texts], np.int64)
    padded = b"".join(
        text.ljust(n * WINDOW, bytes([_PADDING])) for text, n in zip(texts, n_windows)
    )
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).T.copy()
    return np.column_stack(
        [
            row_sums(counter.count(windows), lengths_to_offsets(n_windows))
            for counter in counters
        ]
    )


def _identify_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    normalized = _normalize_letters(texts)
    sizes = np.array([len(text) for text in normalized])
    is_scorable = pc.match_substring_regex(texts, _LETTER).to_numpy(
        zero_copy_only=False
    ) & bool(model.languages)
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    if is_scorable.any():
        phrase_bits = np.log2(
            [max(len(reference), 256) for reference in model.references]
        )
        costs = (
            count_phrases(normalized, _get_cached_counters(model.references))[
                is_scorable
            ]
            * phrase_bits
        )
        min_costs = costs.min(axis=1)
        labels[is_scorable] = np.array(model.languages, object)[costs.argmin(axis=1)]
        candidate_costs = np.column_stack(
            (costs, _UNKNOWN_BITS_PER_BYTE * sizes[is_scorable])
        )
        scores[is_scorable] = np.exp2(
            -np.logaddexp2.reduce(
                (min_costs[:, None] - candidate_costs) / _BITS_PER_HALVING, axis=1
            )
        )
        bits_per_byte[is_scorable] = min_costs / np.maximum(sizes[is_scorable], 1)
    columns = [
        pa.array(labels, pa.string()),
        scores,
        pa.array(bits_per_byte, mask=~is_scorable),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])


def _normalize_letters(texts: pa.Array) -> list[bytes]:
    """Normalize texts to runs of lowercase letters, each followed by a single space."""
    characters, offsets = code_points(append_suffix(texts, "  "))
    lowercased = _build_letter_table().take(characters)
    is_letter = lowercased != SPACE
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    lowercased[offsets[1:] - 1], keep_mask[offsets[1:] - 1] = ord("\n"), True
    return str(lowercased[keep_mask].data, "utf-32-le").encode().split(b"\n")[:-1]


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table mapping letters and combining marks to lowercase, and everything else to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, "<u4")
    for letter in regex.findall(
        r"[\p{L}\p{M}]", str(all_characters().tobytes(), "utf-32-le", "ignore")
    ):
        table[ord(letter)] = ord(letter.lower()[0])
    return table


def _get_cached_counters(references: tuple[bytes, ...]) -> list[PhraseCounter]:
    return get_cached_model(
        references, lambda: [PhraseCounter(reference) for reference in references]
    )
