"""Test language identification: phrase counts against substring search, and predictions on unseen texts."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from streetdues.llm import language
from streetdues.llm.language import (
    PhraseCounter,
    count_phrases,
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from tests.building import frame
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

LABELLED_SCHEMA = "text string, lang string"
SHARED_TEXT = generate_text(1, 15)
SYLLABLES = {
    "en": "th an er on re in ed st ou ing",
    "de": "sch er ei un ge ch ä en be ung",
    "ru": "ст но то на ен ов",
}


@pytest.fixture(scope="module")
def labelled(spark):
    """Return an imbalanced training set where English has 30 times as many texts as each other language."""
    class_sizes = {"en": 900, "de": 30, "ru": 30}
    rows = [
        (generate_text(n, 40, SYLLABLES[lang]), lang)
        for lang, size in class_sizes.items()
        for n in range(size)
    ]
    return with_conflicting_columns(
        frame(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "xx"), ("123", "xx"), ("unlabelled", None)],
        )
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    n_phrases, start = 0, 0
    for end in range(len(text)):
        if end % language.WINDOW == 0 or text[start : end + 1] not in reference:
            n_phrases, start = n_phrases + 1, end
    return n_phrases


@given(
    st.lists(st.text("abc "), min_size=1),
    st.text("ab ", min_size=1),
    st.integers(1, 150),
)
def test_phrase_counts_match_greedy_substring_search(texts, reference, repeats):
    texts, reference = [text.encode() * repeats for text in texts], reference.encode()
    phrase_counts = count_phrases(texts, [PhraseCounter(reference)])
    assert phrase_counts[:, 0].tolist() == [
        count_greedy_phrases(text, reference) for text in texts
    ]


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    texts = [
        (generate_text(5_000 + n, 25, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(30)
    ]
    texts += [
        (
            f"{generate_text(1, 3_000)} {generate_text(2, 30_000, SYLLABLES['de']).upper()}",
            "de",
        )
    ]
    predictions_df = identify_languages(
        documents(spark, enumerate(text for text, _ in texts)), model
    )
    assert_rows(
        predictions_df.filter("score > 0.9").select("doc_id", "lang_pred"),
        list(enumerate(lang for _, lang in texts)),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows([generate_text(1, 50), generate_text(2, 50), "中文"])
    predictions = collect_rows(identify_languages(documents(spark, rows), model))
    assert model.languages == ("de", "en", "ru") and all(
        0 <= row[2] <= 1 for row in predictions
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_rows([(doc_id, lang == "und") for doc_id, lang, *_ in predictions], expected)


def test_filter_keeps_confidently_identified_rows_unchanged(spark, model):
    valid_rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(2, 50, SYLLABLES["ru"])),
    ]
    input_df = documents(
        spark, [*valid_rows, (1, None), (2, ""), (3, "12 + 34"), (4, "中文的句子" * 40)]
    )
    assert_rows(
        filter_identified_documents(input_df, model), documents(spark, valid_rows)
    )


def test_training_sample_is_bounded_and_invariant_to_duplicates_and_partitioning(
    labelled,
):
    small_model = train_language_model(labelled, passages=20, passage_chars=50)
    assert all(
        500 < len(reference.decode()) <= 20 * 51 for reference in small_model.references
    )
    assert (
        train_language_model(
            labelled.union(labelled).repartition(3), passages=20, passage_chars=50
        )
        == small_model
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0)), ([(SHARED_TEXT, "b"), (SHARED_TEXT, "a")], ("a", 0.5))],
)
def test_empty_training_set_and_ties_give_deterministic_predictions(
    spark, rows, expected
):
    predictions_df = identify_languages(
        documents(spark, [(1, SHARED_TEXT)]),
        train_language_model(frame(spark, LABELLED_SCHEMA, rows)),
    )
    assert_rows(predictions_df.select("lang_pred", "score"), [expected])


def test_filter_with_empty_model_drops_only_texts_without_letters(spark):
    filtered_df = filter_identified_documents(
        documents(spark, [(1, SHARED_TEXT), (2, None), (3, "12")]),
        language.LanguageModel((), ()),
    )
    assert_rows(filtered_df.select("doc_id"), [(1,)])
