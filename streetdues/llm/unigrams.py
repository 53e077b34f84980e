"""Exact unigram model of a corpus, used as a baseline for evaluating language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded set of the most frequent
words is broadcast for map-side lookups. The remaining words are joined to the vocabulary; with the
frequent words filtered out, that join has no hot keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    isnull,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from streetdues.llm.arrays import TokenizedTexts, lengths_to_offsets, row_sums
from streetdues.llm.tasks import (
    Batches,
    map_batches,
    of_text,
    slice_batches,
    sanitize_text,
)
from streetdues.operators.joins import lookup
from streetdues.sources.scratch import releasing_shuffles, materialize_to_parquet

SMOOTHING = 0.5
COMMON_WORDS = 1 << 18

_COMMON_WORD_BYTES = 32
_MAX_BUFFERED_WORDS = 1 << 20


@dataclass(frozen=True)
class UnigramModel:
    """A ``count`` per ``word``, plus corpus totals. Tokens include all words and one end token per text."""

    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def count_words(train_df: DataFrame) -> UnigramModel:
    """Count all words in the ``text`` column, splitting on ASCII whitespace and lowercasing A-Z."""

    def count_partition(batches: Batches) -> Batches:
        buffer: list[pa.Table] = []
        for batch in slice_batches(batches):
            uniques, codes = TokenizedTexts.split(batch["text"]).numbered()
            buffer.append(pa.table({"word": uniques, "count": np.bincount(codes)}))
            # Words are never empty, so the empty string can represent the end-of-text token.
            buffer.append(pa.table({"word": [""], "count": [len(batch)]}))
            if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
                yield from _merge_word_counts(buffer)
                buffer = []
        yield from _merge_word_counts(buffer) if buffer else ()

    counts_df = map_batches(
        train_df.select(sanitize_text().alias("text")),
        count_partition,
        "word string, count long",
    )
    with releasing_shuffles(train_df.sparkSession):
        vocab_df = materialize_to_parquet(
            counts_df.repartition("word")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
    totals = vocab_df.selectExpr(
        "sum(count) filter (where word = '')", "sum(count)", "count(*)"
    ).first()
    return UnigramModel(vocab_df, *(total or 0 for total in totals))


def score_unigrams(
    docs_df: DataFrame, model: UnigramModel, max_broadcast_words: int = COMMON_WORDS
) -> DataFrame:
    """Replace each row's ``text`` with ``n_tokens``, ``n_known`` and ``base_score`` (its log10 probability).

    Uses additive smoothing (``SMOOTHING``) with one extra entry for all out-of-vocabulary words. Existing
    columns with the output names are overwritten, and other columns pass through. Null or blank text has
    only the end token. Duplicate rows are preserved. ``max_broadcast_words`` limits the broadcast size
    and does not affect the results.
    """
    spark = docs_df.sparkSession
    common_vocab = spark.sparkContext.broadcast(
        _collect_most_frequent_words(model.vocabulary, max_broadcast_words)
    )
    smoothed_total = model.n_tokens + SMOOTHING * (model.n_distinct + 1)

    def score_common_words(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.split(texts)
        uniques, codes = words.numbered()
        matches = pc.index_in(common_vocab.value["word"], uniques)
        counts = np.zeros(len(uniques))
        counts[matches.drop_null()] = common_vocab.value["count"].filter(
            matches.is_valid()
        )
        is_rare = (counts == 0)[codes]
        log_probs = np.where(
            counts > 0, np.log10((counts + SMOOTHING) / smoothed_total), 0
        )[codes]
        rare_words = pa.ListArray.from_arrays(
            lengths_to_offsets(row_sums(is_rare, words.of_text)),
            uniques.take(codes[is_rare]),
        )
        columns = [
            np.diff(words.of_text),
            row_sums(log_probs, words.of_text, np.float64),
            rare_words,
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "of_common", "rare"])

    common_scores = of_text(
        spark, score_common_words, "n_words long, of_common double, rare array<string>"
    )
    passthrough_cols = struct(
        docs_df.drop("text", "n_tokens", "n_known", "base_score")["*"]
    )
    scored_df = docs_df.select(
        passthrough_cols.alias("carried"), common_scores.alias("found")
    )
    scored_df = materialize_to_parquet(
        scored_df.select(
            "carried", "found.*", monotonically_increasing_id().alias("row")
        )
    )

    rare_df = lookup(
        scored_df.select("row", explode("rare").alias("word")),
        model.vocabulary,
        ["word"],
        "left",
    )
    rare_scores_df = rare_df.groupBy("row").agg(
        F.sum(log10((zeroifnull("count") + SMOOTHING) / smoothed_total)).alias(
            "of_rare"
        ),
        count_if(isnull("count")).alias("n_unknown"),
    )
    end_log_prob = math.log10((model.n_texts + SMOOTHING) / smoothed_total)
    return scored_df.join(rare_scores_df, "row", "left").select(
        "carried.*",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_words") - zeroifnull("n_unknown") + int(model.n_texts > 0)).alias(
            "n_known"
        ),
        (col("of_common") + zeroifnull("of_rare") + end_log_prob).alias("base_score"),
    )


def _merge_word_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(tables)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return (
        sums.select(["word", "count_sum"])
        .rename_columns(["word", "count"])
        .to_batches(1 << 16)
    )


def _collect_most_frequent_words(vocab_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words, selecting whole log-scale frequency buckets."""
    short_words_df = vocab_df.filter(octet_length("word") <= _COMMON_WORD_BYTES)
    frequency_bucket = floor(4 * log2("count"))
    min_bucket, n_words = math.inf, 0
    for bucket, bucket_size in sorted(
        short_words_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (n_words := n_words + bucket_size) <= limit:
            min_bucket = bucket
    return (
        short_words_df.filter(frequency_bucket >= min_bucket).toArrow().combine_chunks()
    )
