"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

Each input partition becomes an index segment sorted by term, so indexing needs no shuffle and
high-frequency terms are spread across all segments. Phrase search subtracts each term's offset in the
phrase from its posting positions, which aligns the posting lists on the phrase start. The lists of
the two rarest terms are intersected first. The remaining lists, which hold nearly all postings, are
probed only at the resulting candidate positions.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    row_number,
    sequence,
    split,
    transform,
    translate,
    when,
)

from streetdues.llm.selection import broadcast_if_small
from streetdues.operators.joins import lookup
from streetdues.sources.scratch import materialize_to_parquet

# Words are delimited by non-alphanumeric ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# End-of-document sentinel. It never matches a word, and its position equals the document's word count.
_END_MARKER = ""


def tokenize_words(text: Column | str) -> Column:
    """Split text into words and lowercase ASCII letters. Null text yields an empty array."""
    return transform(_split_words(text), _lowercase_ascii)


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted ``term``, ``document`` and ``position`` postings. ``document`` is a surrogate key per indexed row."""

    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, location: str, terms: DataFrame | None = None
    ) -> PositionalIndex:
        """Index all ``doc_id`` and ``text`` rows, including null and duplicate ids, into a new directory.

        If the phrases are known in advance, pass their materialized, distinct ``term`` values as ``terms``
        to index only those.
        """
        keyed_docs = documents.select(
            monotonically_increasing_id().alias("document"), "doc_id", "text"
        )
        tokens = posexplode(array_append(_split_words("text"), _END_MARKER)).alias(
            "position", "word"
        )
        postings = keyed_docs.select("document", "doc_id", tokens).select(
            _lowercase_ascii(col("word")).alias("term"),
            "document",
            "position",
            when(col("word") == _END_MARKER, col("doc_id")).alias("doc_id"),
        )
        if terms is not None:
            sentinel = documents.sparkSession.range(1).select(lit(_END_MARKER))
            postings = lookup(
                postings,
                broadcast_if_small(terms.select("term").union(sentinel)),
                ["term"],
                "left_semi",
            )
        postings.sortWithinPartitions("term").write.parquet(
            location, compression="zstd"
        )
        return cls.open(documents.sparkSession, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> PositionalIndex:
        return cls(spark.read.parquet(location))

    def documents(self) -> DataFrame:
        """Return ``document``, ``doc_id`` and ``n_words`` for every indexed row."""
        end_markers = self.postings.filter(col("term") == _END_MARKER)
        return end_markers.select(
            "document", "doc_id", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for phrases, each given as a unique ``phrase_id`` and an array of ``terms``.

        A phrase matches if every term occurs within ``slop`` words of its expected position relative to
        the rarest term (the earliest one on ties). Each match returns ``phrase_id``, ``document``, ``start``,
        ``length`` and ``displacement``, the sum of those distances, which is 0 for an exact match.
        Phrases with a null id, a null or empty term, or no terms match nothing.
        """
        phrase_terms = materialize_to_parquet(self._slots_by_rarity(phrases))
        rarest = self._starts(phrase_terms.filter("rarity = 1"), 0)
        second_rarest = self._starts(
            phrase_terms.filter("rarity = least(2, length)"), slop
        )
        candidates = materialize_to_parquet(
            rarest.join(second_rarest, ["phrase_id", "document", "start"], "left_semi")
        )

        probes = lookup(
            candidates, broadcast_if_small(phrase_terms), ["phrase_id"]
        ).withColumn("shift", _explode_slop_offsets(slop))
        probes = probes.withColumn("position", expr("start + offset + shift"))
        candidate_docs = broadcast_if_small(candidates.select("document").distinct())
        candidate_postings = self.postings.drop("doc_id").join(
            candidate_docs, "document", "left_semi"
        )
        match_keys = ["phrase_id", "document", "start", "length"]
        return (
            probes.join(
                candidate_postings, ["document", "position", "term"], "left_semi"
            )
            .repartition(*match_keys)
            .groupBy(*match_keys, "offset")
            .agg(F.min(F.abs("shift")).alias("distance"))
            .groupBy(*match_keys)
            .agg(count("*").alias("found"), F.sum("distance").alias("displacement"))
            .filter("found = length")
            .drop("found")
        )

    def _slots_by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Explode each phrase into one row per term, ranked by ascending posting list size."""
        phrase_terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        phrase_terms = phrase_terms.withColumn("term", nullif("term", lit(_END_MARKER)))
        term_counts = self.postings.groupBy("term").agg(count("*").alias("list_size"))
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("list_size"), "offset"
        )
        return lookup(phrase_terms, term_counts, ["term"], "left").withColumn(
            "rarity", row_number().over(rarity_window)
        )

    def _starts(self, phrase_terms: DataFrame, slop: int) -> DataFrame:
        """Return the candidate phrase start positions implied by the postings of ``phrase_terms``."""
        term_postings = lookup(
            self.postings,
            broadcast_if_small(phrase_terms.select("term", "phrase_id", "offset")),
            ["term"],
        )
        start = expr("position - offset - shift").alias("start")
        return term_postings.withColumn("shift", _explode_slop_offsets(slop)).select(
            "phrase_id", "document", start
        )


def _explode_slop_offsets(slop: int) -> Column:
    return explode(sequence(lit(-slop), lit(slop))) if slop else lit(0)


def _split_words(text: Column | str) -> Column:
    return array_remove(split(coalesce(text, lit("")), _SEPARATORS), "")


def _lowercase_ascii(word: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
