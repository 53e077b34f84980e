"""Score texts by how well a context-mixing model of the corpus compresses them.

Each text is normalized to its words, with A-Z lowercased and a space after each word, followed by an
end-of-text marker. Training makes two passes: one for byte frequencies and one for distinct events,
which give the bit counts of all contexts. A separate ``mixing.Mixer`` is then trained on each event block,
and each parameter is averaged across mixers, weighted by its accumulated gradient magnitude.

Every context has its own counts, so the table grows with the corpus. It is broadcast if its measured
size is small enough, and otherwise joined to the events of the scored texts, with the same result.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, sha2, struct, unhex

from streetdues.llm.arrays import TokenizedTexts, row_sums
from streetdues.llm.contexts import (
    CountTable,
    count_contexts,
    build_event_blocks,
    materialize_large_rows,
    compute_text_costs,
)
from streetdues.llm.mixing import (
    END_OF_TEXT,
    HuffmanCode,
    ContextCode,
    CachedMixer,
    Mixer,
    extract_events,
)
from streetdues.llm.tasks import (
    Batches,
    of_text,
    slice_batches,
    sum_partition_vectors,
    sanitize_text,
    get_cached_model,
)
from streetdues.operators.joins import lookup
from streetdues.sources.scratch import releasing_shuffles

# A slot takes 16 bytes including its key, so at most 128 MB are broadcast.
MAX_SLOTS = 1 << 23
COMMON_EVENTS = 1 << 21


@dataclass(frozen=True)
class MixingModel:
    """Trained model. ``index`` and ``counts`` broadcast the full ``table``, or are None if it is too large.

    ``events`` holds the blocks of distinct events from the training texts.
    """

    table: CountTable
    events: DataFrame
    parameters: np.ndarray
    index: Broadcast | None = None
    counts: Broadcast | None = None
    identity: uuid.UUID = field(default_factory=uuid.uuid4)

    @property
    def code(self) -> ContextCode:
        return self._broadcasts()[0].value

    def mixer(self) -> Mixer:
        return Mixer(self.code, self.counts.value, self.parameters)

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct of ``log10_probability`` and ``bits_per_byte``, counting the end-of-text marker as a byte.

        Scoring does not update the model, so identical texts always get the same score. Null or blank texts
        consist of the marker alone, and long texts are not truncated. No other column is read. A column
        expression cannot join, so this requires a broadcast model; ``score_mixing`` supports any model.
        """
        (index, counts), parameters, model_id = (
            self._broadcasts(),
            self.parameters,
            self.identity,
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            events, offsets = extract_events(TokenizedTexts.split(texts))
            cached_mixer = get_cached_model(
                model_id,
                lambda: CachedMixer(Mixer(index.value, counts.value, parameters)),
            )
            bits = row_sums(cached_mixer.costs(events), offsets, np.float64)
            columns = [-bits * math.log10(2), bits / np.diff(offsets)]
            return pa.StructArray.from_arrays(
                columns, ["log10_probability", "bits_per_byte"]
            )

        return of_text(
            spark, score_batch, "log10_probability double, bits_per_byte double", text
        )

    def _broadcasts(self) -> tuple[Broadcast, Broadcast]:
        if self.counts is None:
            raise ValueError(
                f"{self.table.n_slots} slots were too many to broadcast; use score_mixing"
            )
        return self.index, self.counts


def train_mixing_model(training: DataFrame, max_slots: int = MAX_SLOTS) -> MixingModel:
    """Train on the full ``text`` of every row, treating nulls as empty and counting every duplicate.

    ``max_slots`` limits the broadcast size and does not affect results. With empty input, every byte costs 8 bits.
    """
    texts = training.select(sanitize_text().alias("text"))

    def count_bytes(batches: Batches) -> np.ndarray:
        frequencies = np.zeros(256, np.int64)
        for batch in slice_batches(batches):
            frequencies += np.bincount(
                TokenizedTexts.split(batch["text"]).data, minlength=256
            )
            frequencies[END_OF_TEXT] += len(batch)
        return frequencies

    frequencies = sum_partition_vectors(texts, count_bytes, 256)
    blocks = build_event_blocks(texts, int(frequencies.sum()))
    table = count_contexts(blocks, HuffmanCode.for_counts(frequencies))

    def train_block(events, event_frequencies, code, counts) -> pa.Table:
        mixer = Mixer(code, counts)
        mixer.learn(events, event_frequencies)
        weights = np.sqrt(mixer.squared_gradients)
        return pa.table(
            {"learned": [np.stack((weights * mixer.parameters, weights)).tobytes()]}
        )

    def sum_parameters(batches: Batches) -> np.ndarray:
        vectors = (
            np.frombuffer(serialized.as_py())
            for batch in batches
            for serialized in batch["learned"]
        )
        return sum(vectors, np.zeros(2 * Mixer.N_PARAMETERS))

    mixers = materialize_large_rows(
        training.sparkSession,
        lambda: table.apply(blocks, train_block, "learned binary"),
    )
    with releasing_shuffles(training.sparkSession):
        weighted_sums, weights = sum_partition_vectors(
            mixers, sum_parameters, 2 * Mixer.N_PARAMETERS
        ).reshape(2, -1)
    parameters = (weighted_sums / np.where(weights > 0, weights, 1)).astype(np.float32)
    if table.n_slots > max_slots:
        return MixingModel(table, blocks, parameters)
    index, counts = map(training.sparkSession.sparkContext.broadcast, table.collected())
    return MixingModel(table, blocks, parameters, index, counts)


def score_mixing(
    documents: DataFrame,
    model: MixingModel,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df.drop("text"),
    common_events: int = COMMON_EVENTS,
) -> DataFrame:
    """Replace each row's ``text`` with ``mixed``, the ``MixingModel.score`` struct, for a model of any size.

    ``transform`` drops the text and passes the other columns through. It can be another scorer, which then
    shares the same scan of the text. ``common_events`` limits a broadcast's size and does not affect results.

    A non-broadcast model needs an extra scan, and its scores are joined back on the SHA-256 of the text.
    """
    spark = documents.sparkSession
    if model.counts is not None:
        return transform(documents.withColumn("mixed", model.score(spark)))
    digest = unhex(sha2(sanitize_text(), 256))
    texts = documents.select(digest.alias("digest"), sanitize_text().alias("text"))
    costs = materialize_large_rows(
        spark,
        lambda: compute_text_costs(
            texts, model.table, model.parameters, model.events, common_events
        ),
    )
    # Deduplicate by digest; identical texts have the same cost.
    costs = costs.groupBy("digest").agg(
        F.min("n_bytes").alias("n_bytes"), F.min("bits").alias("bits")
    )

    transformed = transform(documents.withColumn("mixed", digest))
    passthrough = struct(transformed.drop("mixed")["*"], lit(0).alias("mixed")).alias(
        "carried"
    )
    with_costs = lookup(
        transformed.select(passthrough, col("mixed").alias("digest")),
        costs,
        ["digest"],
        "left",
    )
    bits = coalesce("bits", raise_error("the texts changed between two readings"))
    score_cols = (-bits * math.log10(2)).alias("log10_probability"), (
        bits / col("n_bytes")
    ).alias("bits_per_byte")
    return with_costs.select(
        col("carried").withField("mixed", struct(*score_cols)).alias("carried")
    ).select("carried.*")
