"""Detect and remove training documents that overlap a benchmark, using phrase search in an inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from streetdues.llm.postings import PositionalIndex, tokenize_words
from streetdues.llm.selection import (
    broadcast_if_small,
    row_identity,
    exclude_by_identity,
)
from streetdues.operators.joins import lookup
from streetdues.sources.scratch import new_scoped_scratch_path, materialize_to_parquet

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure the n-gram overlap of each document (``doc_id``, ``text``) with benchmark items (``item_id``, ``text``).

    An n-gram is ``window_words`` consecutive words of an item, or all words of a shorter item. The
    result has ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching n-gram), ``item_ids``
    (the matched items, distinct and sorted as strings) and ``contaminated`` (at least one word and at
    least ``percent`` percent of the words are covered).

    Null texts have no words, and an item without words has no n-grams. Every row of ``documents`` gets
    its own result, even with a null or duplicate id. An item with a null id counts towards ``n_hit`` but
    is not listed. Duplicate items count once. An empty benchmark matches nothing, and empty ``documents``
    produce no rows. Texts are searched without truncation, and other columns are ignored.
    """
    ngrams = materialize_to_parquet(_build_benchmark_ngrams(benchmark, window_words))
    phrases = materialize_to_parquet(
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    terms = phrases.select(explode("terms").alias("term")).distinct()
    index = PositionalIndex.build(
        documents, new_scoped_scratch_path(documents.sparkSession), terms
    )
    matches = materialize_to_parquet(index.search(phrases))

    phrase_items = broadcast_if_small(
        lookup(ngrams, phrases, ["terms"]).select("phrase_id", "item_id")
    )
    matched_items = (
        lookup(matches, phrase_items, ["phrase_id"])
        .groupBy("document")
        .agg(collect_set("item_id").alias("items"))
    )
    n_hit = zeroifnull("n_hit")
    return (
        index.documents()
        .join(_count_covered_words(matches), "document", "left")
        .join(matched_items, "document", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            sort_array(coalesce("items", array())).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by ``measure_contamination``. Each row is evaluated on its own text, regardless of its id."""
    scores = measure_contamination(
        documents.select(row_identity().alias("doc_id"), "text"), benchmark, **options
    )
    return exclude_by_identity(
        documents,
        materialize_to_parquet(
            scores.filter("contaminated").select("doc_id").distinct()
        ),
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), tokenize_words("text").alias("words")
    ).filter("size(words) > 0")
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window_words))
    return items.select("item_id", explode(ngrams).alias("terms")).distinct()


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by each document's matches, counting overlaps only once."""
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = col("start") + col("length")
    n_newly_covered = greatest(
        end - greatest("start", F.max(end).over(preceding_window)), lit(0)
    )
    return (
        matches.select("document", n_newly_covered.alias("added"))
        .groupBy("document")
        .agg(F.sum("added").alias("n_hit"))
    )
