"""Test corpus queries on the sample tables, using reference SQL where possible and held-out accuracy otherwise."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from streetdues.crosscheck import load_statement
from streetdues.llm import queries
from streetdues.llm.__main__ import main
from streetdues.llm.recipes import table
from streetdues.llm.tokenizing import get_vocabulary_path
from tests.comparing import assert_matches_sql, assert_rows, collect_rows


def remainder(doc_id: int, modulus: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % modulus


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.archived_pages,
        queries.nearest_embeddings,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), load_statement(query.__name__), sample_dir
    )


def test_language_identification_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        table(spark, sample_dir, "documents"), "doc_id"
    )
    rows = collect_rows(predictions_df, "doc_id", "held_out", "lang_pred", "lang")
    assert all(held_out == (remainder(doc_id, 3) == 1) for doc_id, held_out, *_ in rows)
    assert (
        np.mean(
            [predicted == lang for _, held_out, predicted, lang in rows if held_out]
        )
        > 0.93
    )


def test_quality_classifier_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.quality_scores(spark, sample_dir).join(
        table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = collect_rows(predictions_df, "doc_id", "held_out", "predicted", "quality")
    assert all(held_out == (remainder(doc_id, 5) == 0) for doc_id, held_out, *_ in rows)
    assert (
        np.mean(
            [predicted == label for _, held_out, predicted, label in rows if held_out]
        )
        > 0.9
    )


def test_context_mixing_compresses_held_out_texts(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    assert scores.held_out.tolist() == [
        remainder(doc_id, 5) == 1 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score < 0).all() and scores.bits_per_byte[
        scores.held_out
    ].median() < 2.8


def test_cli_writes_token_shards_and_summary(spark, sample_dir, tmp_path):
    main(
        [
            "stored_token_ids",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/out",
            "--target",
            f"{tmp_path}/ids",
        ]
    )
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    token_offset = 0
    expected = []
    for doc_id, text in sorted(
        collect_rows(table(spark, sample_dir, "documents"), "doc_id", "text")
    ):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, token_offset, len(token_ids), zlib.crc32(token_ids)))
        token_offset += len(token_ids)
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
    assert (
        token_offset
        < sum(shard.stat().st_size for shard in tmp_path.rglob("*.svb"))
        < 1.7 * token_offset
    )
