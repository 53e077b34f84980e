"""Tests for parity with the reference tokenizer and lossless token file round trips."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streetdues.llm import streamvbyte
from streetdues.llm.arrays import lengths_to_offsets
from streetdues.llm.token_files import read_token_files, write_token_files
from streetdues.llm.tokenizing import (
    ID_TYPE,
    FragmentEncoder,
    tokenize,
    get_vocabulary_path,
    get_vocabulary_size,
)
from tests.building import frame
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

TOKENS_SCHEMA = "doc_id long, ids binary"
FRAGMENTS = [
    *" \n\t\r\xa0\u2003\u3000\x85\x1c'.,~1aAΣé\u0301🌳",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def encoders(name: str) -> tuple[Tokenizer, FragmentEncoder]:
    tokenizer_json = Path(get_vocabulary_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), FragmentEncoder(
        tokenizer_json, memory=2_000
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_fragment_encoder_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = encoders(name)
    actual = [
        part
        for _, ids, offsets in encoder.encode(pa.array(texts))
        for part in np.split(ids, offsets[1:-1])
    ]
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_streamvbyte_encodes_expected_control_and_data_bytes():
    (control, _), (data, _) = streamvbyte.encode(
        np.array([1, 256, 65_536, 2**24, 255], ID_TYPE), np.array([0, 5])
    )
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255]


@given(
    st.lists(
        st.lists(
            st.integers(0, 2**32 - 1)
            | st.sampled_from([255, 256, 2**16, 2**24 - 1, 2**24])
        )
    )
)
def test_streamvbyte_round_trip(rows):
    values = np.array(sum(rows, []), ID_TYPE)
    counts = np.array(list(map(len, rows)), np.int64)
    (control, _), (data, _) = streamvbyte.encode(values, lengths_to_offsets(counts))
    assert streamvbyte.decode(control, data, counts).tolist() == values.tolist()


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    rows = with_edge_case_rows(generate_text(i, 3 * i + 1) for i in range(70))
    name = "word_bpe_49k.json"
    tokens_df = with_conflicting_columns(
        tokenize(documents(spark, rows[::-1]), get_vocabulary_path(name), end_id=2)
    )
    write_token_files(
        tokens_df,
        str(tmp_path),
        get_vocabulary_size(get_vocabulary_path(name)),
        block_bytes=500,
    )
    # Simulate an orphaned shard left by a task attempt whose executor was lost.
    (tmp_path / "shards" / "000000-lost.svb").write_bytes(b"SVB1")

    tokenizer = encoders(name)[0]
    stored_rows = collect_rows(read_token_files(spark, str(tmp_path)))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    doc_ids, offsets, lengths, ids = zip(*sorted(stored_rows, key=lambda row: row[1]))
    assert_rows(
        list(zip(doc_ids, (np.frombuffer(buffer, ID_TYPE).tolist() for buffer in ids))),
        expected,
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: -1 if doc_id is None else doc_id
    )
    assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    frequencies = Counter(token for _, doc_tokens in expected for token in doc_tokens)
    ranked_ids = np.fromfile(tmp_path / "ranks.bin", ID_TYPE)[
        : len(frequencies)
    ].tolist()
    assert ranked_ids == sorted(
        frequencies, key=lambda token: (-frequencies[token], token)
    )


def test_read_raises_on_corrupt_block(spark, tmp_path):
    write_token_files(
        frame(spark, TOKENS_SCHEMA, [(1, bytes(8)), (2, None)]), str(tmp_path), n_ids=4
    )
    assert_rows(
        read_token_files(spark, str(tmp_path)), [(1, 0, 2, bytes(8)), (2, 2, 0, b"")]
    )
    for shard in tmp_path.rglob("*.svb"):
        shard.write_bytes(shard.read_bytes()[:-1] + b"\x03")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trip(spark, tmp_path):
    write_token_files(frame(spark, TOKENS_SCHEMA, []), str(tmp_path), n_ids=4)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
