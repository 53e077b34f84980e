"""Test the inverted index and contamination detection against a brute-force scan of each text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from streetdues.llm import selection
from streetdues.llm.decontamination import measure_contamination, drop_contaminated
from streetdues.llm.postings import PositionalIndex
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import (
    documents,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = " ".join(f"q{i}" for i in range(20))


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hits.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hits),
        sorted(map(str, matched_ids - {None})),
        bool(hits) and 20 * len(hits) >= len(words),
    )


def make_contaminated_text(start: int, stop: int, padding: int = 0) -> str:
    return " ".join([*QUESTION.split()[start:stop], *["pad"] * padding])


@pytest.mark.parametrize("broadcast_rows", [selection.BROADCAST_ROWS, -1])
def test_contamination_matches_brute_force_scan(
    spark, settings, monkeypatch, broadcast_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(selection, "BROADCAST_ROWS", broadcast_rows)
    items = [
        (9, QUESTION),
        (9, QUESTION),
        (10, make_contaminated_text(3, 16)),
        (None, "no id"),
        (2, "ÄÖ"),
        (3, "la " * 14),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, "word"),
        (7, "äö İı"),
        (8, generate_text(99, 30_000)[-90:]),
    ]
    texts = [
        QUESTION.upper().replace(" ", "_-"),
        make_contaminated_text(0, 12),
        "No ID here",
        "la " * 40,
        f"{QUESTION} " * 3,
    ]
    texts += [
        make_contaminated_text(2, 15, 247),
        make_contaminated_text(2, 15, 248),
        *(QUESTION.replace("q9", new) for new in ("q9 extra", "q8")),
    ]
    rows = with_edge_case_rows(texts)
    expected = [
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    ]
    assert [row[-1] for row in expected[5:9]] == [True, False, False, False]
    assert_rows(
        measure_contamination(
            documents(spark, rows),
            with_conflicting_columns(frame(spark, ITEMS_SCHEMA, items)),
        ),
        expected,
    )


def test_empty_inputs_report_no_contamination(spark):
    assert_rows(
        measure_contamination(
            documents(spark, [(1, "a b")]), frame(spark, ITEMS_SCHEMA, [])
        ),
        [(1, 2, 0, [], False)],
    )
    assert measure_contamination(
        documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "a")])
    ).isEmpty()


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    input_df = documents(spark, [*clean_rows, (1, QUESTION), (None, QUESTION)])
    filtered_df = drop_contaminated(
        input_df, frame(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    )
    assert filtered_df.columns == input_df.columns
    assert_rows(filtered_df, documents(spark, clean_rows))


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force_scan(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcdef", range(1, 7), k=rng.randint(0, 60)) for _ in range(25)
    ]
    phrases = [rng.choices("abcdefz", k=rng.randint(1, 4)) for _ in range(30)]
    term_counts = Counter(word for text in texts for word in text)
    expected = []
    for phrase_id, terms in enumerate(phrases):
        rarest_offset = min(
            range(len(terms)), key=lambda offset: term_counts[terms[offset]]
        )
        for doc_id, text in enumerate(texts):
            for start in (
                pos - rarest_offset
                for pos, word in enumerate(text)
                if word == terms[rarest_offset]
            ):
                distances = [
                    min(
                        (
                            abs(pos - start - offset)
                            for pos, word in enumerate(text)
                            if word == term
                        ),
                        default=99,
                    )
                    for offset, term in enumerate(terms)
                ]
                expected += [(phrase_id, doc_id, start, sum(distances))] * (
                    max(distances) <= slop
                )

    index = PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), str(tmp_path / "index")
    )
    invalid_phrases = [
        (None, ["a"]),
        (90, ["a", None]),
        (91, []),
        (92, None),
        (93, [""]),
    ]
    matches_df = index.search(
        frame(
            spark,
            "phrase_id long, terms array<string>",
            [*enumerate(phrases), *invalid_phrases],
        ),
        slop,
    )
    matches_df = matches_df.join(index.documents(), "document")
    assert_rows(
        matches_df.select("phrase_id", "doc_id", "start", "displacement"), expected
    )
