"""Test the corpus pipeline end to end on synthetic documents that exercise every filtering stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(1_000, 30)

CLEAN_DOCS = [(i, generate_text(i, 150 + i)) for i in range(80)]
SPAM_DOCS = [(100 + i, f"BUY {i} NOW $$$\n" * (20 + i)) for i in range(30)]
CLEAN_EDGE_CASE_DOCS = [
    (None, generate_text(500, 200)),
    (3, generate_text(501, 200)),
    (250, f"{generate_text(502, 1_500)} {QUESTION}"),
]
REJECTED_DOCS = [
    *((200, None), (201, ""), (202, "12 34"), (None, None)),
    *(
        CLEAN_DOCS[0],
        (203, CLEAN_DOCS[1][1]),
        (None, CLEAN_DOCS[2][1]),
        (204, CLEAN_DOCS[79][1].replace(" ", "\n", 2) + " on"),
    ),
    (205, f"{generate_text(503, 150)} {QUESTION}"),
]


@pytest.mark.parametrize(
    "wanted", [CLEAN_DOCS + CLEAN_EDGE_CASE_DOCS, []], ids=["planted", "empty"]
)
def test_pipeline_packs_exactly_the_clean_documents(
    spark, tmp_path, new_scratch, wanted
):
    rows = [
        (*row, "en" if len(row[1] or "") % 9 else None, None, None)
        for row in wanted and wanted + SPAM_DOCS + REJECTED_DOCS
    ]
    labels = [
        (doc_id, int(doc_id < 100), None)
        for doc_id, _ in wanted and CLEAN_DOCS + SPAM_DOCS
    ]
    tables = {
        "documents": frame(spark, DOCUMENTS_SCHEMA, rows),
        "labels": frame(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": frame(
            spark, "item_id long, text string", wanted and [(1, QUESTION), (None, None)]
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(tmp_path / f"{name}.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id, _ in wanted],
    )
    assert len(new_scratch()) == 1
