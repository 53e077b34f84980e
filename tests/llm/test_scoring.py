"""Test that unigram baseline scores match reference counts and that the mixer gives a valid distribution."""

from __future__ import annotations

import math
import random
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from streetdues.llm import contexts, mixing
from streetdues.llm.arrays import TokenizedTexts
from streetdues.llm.mixing import (
    CachedMixer,
    Mixer,
    count_bits,
    extract_events,
    count_events,
)
from streetdues.llm.perplexity import train_mixing_model, score_mixing
from streetdues.llm.unigrams import count_words, score_unigrams
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    tokenize_on_whitespace,
    documents,
    generate_text,
    with_edge_case_rows,
)

TRAINING_DOCS = with_edge_case_rows(generate_text(seed, 200) for seed in range(60))


@pytest.fixture(scope="module")
def model(spark):
    return train_mixing_model(documents(spark, TRAINING_DOCS), max_slots=1 << 18)


@pytest.fixture
def new_shuffle_bytes(spark):
    """Return a function that sums the sizes of shuffle files created since the test started and still on disk."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for root in disk_manager.localDirsString()
            for path in Path(root).glob("*/shuffle_*.data")
        }

    def get_file_size(path: Path) -> int:
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: sum(map(get_file_size, list_shuffle_files() - existing_files))


def events(*texts: str | None) -> np.ndarray:
    return extract_events(
        TokenizedTexts.split(pa.array([text or "" for text in texts]))
    )[0]


@pytest.mark.parametrize(
    ("training", "common_words"),
    [(TRAINING_DOCS, 30), (TRAINING_DOCS, 1 << 18), ([], 30)],
)
def test_unigram_scores_match_reference(spark, training, common_words):
    counts = Counter(
        token
        for _, text in training
        for token in [*tokenize_on_whitespace(text), "end"]
    )

    def compute_expected_scores(text: str | None) -> tuple:
        freqs = [counts[token] for token in [*tokenize_on_whitespace(text), "end"]]
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in freqs),
        )

    rows = with_edge_case_rows([generate_text(500, 80), "never SEEN th " + "x" * 99])
    scored_df = score_unigrams(
        documents(spark, rows), count_words(documents(spark, training)), common_words
    )
    actual_df = scored_df.select("doc_id", "row", "n_tokens", "n_known", "base_score")
    assert_rows(
        actual_df,
        [(doc_id, "mine", *compute_expected_scores(text)) for doc_id, text in rows],
    )


def test_event_context_uses_only_preceding_bytes_of_same_text():
    assert events("a", "", "The  other").tolist() == [
        *events("a"),
        *events(""),
        *events("the other"),
    ]
    left = events("the other one")
    right = events("the otter")
    assert (left[:6] == right[:6]).all() and left[6] ^ right[6] == (
        ord("h") ^ ord("t")
    ) << 32


def test_distributed_counts_match_single_pass_counts(model):
    expected = np.zeros(model.counts.value.shape, np.uint32)
    count_bits(
        expected,
        model.code,
        *np.unique(events(*(text for _, text in TRAINING_DOCS)), return_counts=True),
    )
    assert (model.counts.value == expected).all()


def test_next_byte_probabilities_sum_to_one(model):
    mixer = model.mixer()
    all_bytes = np.arange(256, dtype=np.uint64) << 32
    for event in events("Thaner on qzx 🌳"):
        assert np.exp2(
            -mixer.costs(event & ~all_bytes[-1] | all_bytes)
        ).sum() == pytest.approx(1, abs=1e-4)


def test_trained_weights_outperform_uniform_weights(model):
    unseen_events = events(generate_text(500, 2_000))
    assert (
        model.mixer().costs(unseen_events).sum()
        < Mixer(model.code, model.counts.value).costs(unseen_events).sum()
    )


def test_partial_aggregation_and_caching_preserve_counts_and_costs(model, monkeypatch):
    monkeypatch.setattr(mixing, "_EVENTS_HELD", 900)
    monkeypatch.setattr(mixing, "_REMEMBERED_BITS", 8)
    batches = [events(generate_text(i // 2, 100)) for i in range(9)]
    cached_mixer = CachedMixer(model.mixer())
    partial_counts = [
        Counter(dict(zip(*event_counts))) for event_counts in count_events(batches)
    ]
    assert 1 < len(partial_counts) < 9 and sum(partial_counts, Counter()) == Counter(
        np.concatenate(batches)
    )
    assert all(
        cached_mixer.costs(batch) == pytest.approx(model.mixer().costs(batch), rel=1e-5)
        for batch in batches
    )


def test_unseen_text_has_much_lower_bits_per_byte_than_shuffled_text(spark, model):
    text = generate_text(500, 300)
    shuffled_text = "".join(random.Random(1).sample(text, len(text)))
    input_df = documents(spark, with_edge_case_rows([text, shuffled_text]))
    scored_rows = collect_rows(
        input_df.select("text", model.score(spark).alias("found")).select(
            "text", "found.*"
        )
    )
    bits_per_byte = {text: bpb for text, _, bpb in scored_rows}
    uniform_entropy = math.log2(len(set(text)))
    assert (
        2 * bits_per_byte[text] < uniform_entropy < bits_per_byte[shuffled_text]
        and bits_per_byte[None] == bits_per_byte[""]
    )
    for text, log10_probability, bpb in scored_rows:
        n_bytes = sum(len(word) + 1 for word in tokenize_on_whitespace(text)) + 1
        assert (
            bpb
            == pytest.approx(bits_per_byte[text])
            == -log10_probability / math.log10(2) / n_bytes
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = train_mixing_model(documents(spark, []), max_slots=1 << 10)
    assert_rows(
        documents(spark, [(1, "text")]).select(
            untrained_model.score(spark)["bits_per_byte"]
        ),
        [(8,)],
    )


def test_unseen_contexts_do_not_collide_with_trained_contexts(model):
    # Generate synthetic words from letters whose UTF-8 bytes never occur in the training texts.
    rng = random.Random(1)
    training_bytes = set("".join(text or "" for _, text in TRAINING_DOCS).encode())
    letters = [
        letter for letter in "бвгджзклмнп" if training_bytes.isdisjoint(letter.encode())
    ]
    unseen_events = np.concatenate(
        [events("".join(rng.choices(letters, k=12)))[4:-1] for _ in range(50)]
    )
    zero_count_mixer = Mixer(
        model.code, np.zeros_like(model.counts.value), model.parameters
    )
    assert (
        model.mixer().costs(unseen_events) == zero_count_mixer.costs(unseen_events)
    ).all()


@pytest.mark.parametrize("training", [TRAINING_DOCS, []])
def test_join_scoring_matches_broadcast_scoring(spark, monkeypatch, training):
    monkeypatch.setattr(contexts, "_TEXT_BYTES_PER_SHARD", 40_000)
    monkeypatch.setattr(contexts, "_EVENTS_PER_BLOCK", 3_000)
    broadcast_model, join_model = (
        train_mixing_model(documents(spark, training), max_slots)
        for max_slots in (1 << 18, -1)
    )
    input_df = documents(
        spark, with_edge_case_rows([generate_text(500, 300), "never SEEN qzx 🌳"])
    )
    expected_df, actual_df = (
        score_mixing(input_df, model, common_events=200).select(
            "doc_id", "row", "mixed.*"
        )
        for model in (broadcast_model, join_model)
    )
    assert broadcast_model.counts is not None and join_model.counts is None
    assert_rows(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize(
    ("rows", "common_events"), [(TRAINING_DOCS, 0), (TRAINING_DOCS, 1 << 18), ([], 200)]
)
def test_join_scoring_matches_broadcast_with_small_batches(
    spark, model, monkeypatch, settings, rows, common_events
):
    monkeypatch.setattr(contexts, "_EVENTS_PER_BLOCK", 1_000)
    monkeypatch.setattr(contexts, "_PENDING_BYTES", 50_000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    join_model = replace(model, index=None, counts=None)
    expected_df, actual_df = (
        score_mixing(
            documents(spark, rows), variant, common_events=common_events
        ).select("doc_id", "row", "mixed.*")
        for variant in (model, join_model)
    )
    assert_rows(actual_df, collect_rows(expected_df))


def test_cost_lookup_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(mixing, "_REMEMBERED_BITS", 4)
    unique_events = np.unique(events(generate_text(1, 100)))
    expected = np.arange(len(unique_events), dtype=np.float32)
    expected[::2] = 0
    costs, miss_indices = mixing.CostLookupTable(
        unique_events[1::2][::-1], expected[1::2][::-1]
    ).recall(unique_events)
    assert (costs == expected).all() and miss_indices.tolist() == list(
        range(0, len(unique_events), 2)
    )


def test_join_scoring_does_not_shuffle_one_row_per_rare_byte(
    spark, model, settings, new_shuffle_bytes
):
    settings({"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (doc_id, f"{doc_id} {generate_text(1, 2_000, 'ka zu mo pi')}")
        for doc_id in range(100)
    ]
    scored_df = score_mixing(
        documents(spark, rows), replace(model, index=None, counts=None), common_events=0
    )
    assert len(scored_df.collect()) == len(rows)
    assert new_shuffle_bytes() < sum(len(text) for _, text in rows)


def test_training_cleans_up_shuffle_files(spark, new_shuffle_bytes):
    training_df = documents(spark, TRAINING_DOCS)
    assert (
        train_mixing_model(training_df, max_slots=-1).table.n_slots
        and count_words(training_df).n_tokens
    )
    # Spark deletes shuffle files asynchronously. Global aggregations leave a few bytes behind.
    deadline = time.monotonic() + 10
    while new_shuffle_bytes() > 2_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert new_shuffle_bytes() <= 2_000
