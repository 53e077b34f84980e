"""Token ids of whole texts, from a ``tokenizers`` vocabulary file.

Most of a corpus is the same words over and over. Texts are therefore cut where the tokenizer would
cut them anyway, only fragments that a worker has not seen go through the tokenizer, and the ids of a
text are put together from those of its fragments. The ids are those of the uncut text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from streetdues.llm.arrays import (
    SPACE,
    lengths_to_offsets,
    from_binary,
    ragged_range,
    split_by_size,
    to_binary,
)
from streetdues.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    sanitize_text,
    get_cached_model,
)

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 48 << 20
_LOOKUP_BYTES = 16 << 20
_ID_BATCH_SIZE = 1 << 19
_FRAGMENT_BYTES_PER_CALL = 1 << 13

# New fragments are tokenized this many to a text, with a word between them that none of them holds.
_FRAGMENTS_PER_JOIN = 32
_SEPARATOR = " ~"
_JOINABLE_PATTERN = r"^[ \n][^~]*[\p{L}\p{N}\p{P}]$"

# Published split patterns in which white space never continues another token, nor punctuation a word.
_WORD_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)

# The last byte but one of every white space character outside ASCII, in UTF-8.
_MAY_BE_WIDE_SPACE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xA0, 0xC2))


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in ``folder``, which defaults to the variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """For each row of ``doc_id`` and ``text``, ``doc_id`` and ``ids``: its token ids and then ``end_id``.

    ``ids`` holds little-endian unsigned 32-bit integers. No special tokens are added. A null or
    empty text has only the end id. Rows with null or repeated ids are treated like any other.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(vocabulary).read_text(encoding="utf-8")
    )

    def encode(batches: Batches) -> Batches:
        encoder = _get_cached_encoder(definition.value)
        for batch in slice_batches(batches, limit=_LOOKUP_BYTES):
            for run, ids, bounds in encoder.encode(batch["text"]):
                ended = to_binary(
                    np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][run], "ids": ended})

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    return map_batches(
        texts,
        encode,
        StructType([texts.schema["doc_id"], StructField("ids", BinaryType())]),
    )


def get_vocabulary_size(vocabulary: str) -> int:
    return max(Tokenizer.from_file(vocabulary).get_vocab().values()) + 1


class FragmentEncoder:
    """A tokenizer that remembers the ids of fragments, in at most ``memory`` bytes between calls."""

    def __init__(self, definition: str, memory: int = _CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        can_cut = _supports_word_splitting(json.loads(definition))
        self._separator = self._encode_each([_SEPARATOR])[0].tolist() if can_cut else []
        self._memory = memory
        self._known = pa.array([], pa.string())
        self._ids = np.zeros(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Runs of the texts, each with its ids as a ragged array."""
        self._forget_surplus()
        data, text_bounds = from_binary(texts)
        cuts = self._cuts(data, text_bounds)
        fragments = to_binary(data, cuts, pa.string()).dictionary_encode()
        entries = self._entries_of(fragments.dictionary)
        numbers = fragments.indices.to_numpy()
        starts = self._bounds[entries]
        lengths = (self._bounds[entries + 1] - starts).astype(np.int32)[numbers]
        of_text = np.searchsorted(cuts, text_bounds)
        sizes = np.diff(lengths_to_offsets(lengths)[of_text])
        for run in split_by_size(sizes, _ID_BATCH_SIZE):
            part = slice(of_text[run.start], of_text[run.stop])
            yield run, self._ids[
                ragged_range(starts[numbers[part]], lengths[part])
            ], lengths_to_offsets(sizes[run])

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Where texts start, a blank or line end follows what is not white space, or ``,`` or ``.`` a letter."""
        is_cut = np.zeros(len(data) + 1, bool)
        if self._separator:
            last, following = data[1:-1], data[2:]
            is_ink = (last > SPACE) & (last < 0x80)
            wide = np.flatnonzero(last >= 0x80)
            is_ink[wide] = ~_MAY_BE_WIDE_SPACE[data[wide]]
            is_cut[2:-1] = is_ink & ((following == SPACE) | (following == ord("\n")))
            is_cut[2:-1] |= (last - ord("a") < 26) & (
                (following == ord(",")) | (following == ord("."))
            )
        is_cut[text_bounds] = True
        return np.flatnonzero(is_cut)

    def _entries_of(self, fragments: pa.Array) -> np.ndarray:
        """The place of each distinct fragment in the memory, after the new ones were added to it."""
        asked = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(asked >= 0)
        entries = np.full(len(fragments), -1)
        entries[asked[hits]] = hits
        new = np.flatnonzero(entries < 0)
        joinable = np.asarray(
            pc.match_substring_regex(fragments.take(new), _JOINABLE_PATTERN)
        ) & bool(self._separator)
        for wanted, encode in (
            (new[joinable], self._encode_joined),
            (new[~joinable], self._encode_each),
        ):
            entries[wanted] = len(self._known) + np.arange(len(wanted))
            self._learn(fragments.take(wanted), encode)
        return entries

    def _learn(
        self,
        fragments: pa.Array,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        runs = split_by_size(
            pc.binary_length(fragments).to_numpy(), _FRAGMENT_BYTES_PER_CALL
        )
        ids, lengths = zip(
            (self._ids, np.diff(self._bounds)),
            *(encode(fragments[run].to_pylist()) for run in runs),
        )
        self._known = pa.concat_arrays([self._known, fragments])
        self._ids, self._bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(lists), ID_TYPE), np.fromiter(
            map(len, lists), np.int64
        )

    def _encode_joined(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for fragments that can stand in one text, which spares the tokenizer's cost per text."""
        ids, _ = self._encode_each(
            [
                _SEPARATOR.join((*group, ""))
                for group in batched(fragments, _FRAGMENTS_PER_JOIN)
            ]
        )
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(fragments) or len(self._separator) > 1:
            return self._encode_each(fragments)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _forget_surplus(self) -> None:
        """Keep the fragments that were met first, since common ones are met early."""
        while self._known.nbytes + self._ids.nbytes > self._memory and len(self._known):
            kept = len(self._known) // 2
            self._known, self._bounds = self._known[:kept], self._bounds[: kept + 1]
            self._ids = self._ids[: self._bounds[-1]]


def _get_cached_encoder(definition: str) -> FragmentEncoder:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_cached_model(definition, lambda: FragmentEncoder(definition))


def _supports_word_splitting(definition: dict) -> bool:
    """Whether every step of a tokenizer is known to give the same ids for texts cut between words."""
    normalizers = _get_stage_steps(definition["normalizer"], "normalizers")
    splitters = _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step["type"] in ("NFC", "NFD", "Lowercase")
            or (step.get("pattern"), step.get("content")) == ({"Regex": r"\s+"}, " ")
            for step in normalizers
        )
        and all(
            (step["type"] == "ByteLevel" and not step["add_prefix_space"])
            or (
                step.get("pattern", {}).get("Regex") in _WORD_PATTERNS
                and step["behavior"] == "Removed"
            )
            for step in splitters
        )
        and any(step.get("invert") or step.get("use_regex") for step in splitters)
        and not any(
            token["rstrip"] or re.search(r"[\s,.]", token["content"])
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


def _get_stage_steps(stage: dict | None, members: str) -> list[dict]:
    return [] if stage is None else stage.get(members, [stage])
