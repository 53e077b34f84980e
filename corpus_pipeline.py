"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All stages but
the last only filter rows, passing any extra columns through unchanged, regardless of their names.

Every stage evaluates a row on its full text, without truncation, and not on its id, which may be null or
duplicated. Nulls in other columns never cause a row to be dropped. Empty input produces empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from streetdues.llm import recipes
from streetdues.llm.decontamination import drop_contaminated
from streetdues.llm.language import filter_identified_documents
from streetdues.llm.packing import pack_pieces
from streetdues.llm.quality import filter_high_quality
from streetdues.llm.simhash import drop_near_duplicates
from streetdues.sources.scratch import releasing_work, staged, materialize_with_cleanup


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match a labelled language.

    Rows without a ``lang`` are excluded from training but still classified. If no row is labelled, every
    text containing a letter is kept. Duplicate rows are all kept or all dropped.
    """
    return filter_identified_documents(docs, recipes.build_language_model(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as empty text, and a score equal to the threshold passes. Duplicate rows are all
    kept or all dropped. If no document is labelled, all rows are kept.
    """
    training_tables = (
        recipes.table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_high_quality(docs, recipes.build_quality_model(*training_tables))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Null ids sort last, and exact duplicates collapse to one row. Null and blank texts form a single group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null texts and texts without words are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, recipes.table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece, with its assigned sequence and offset.

    Null or empty text yields only the end token, long text is split into pieces, and duplicate rows are
    packed separately. Other columns are dropped.
    """
    return pack_pieces(recipes.build_training_pieces(docs))


STAGES = [
    ("language_id", filter_by_language),
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet and read by the next stage. Once it is written, the
    stage's scratch directories and the previous output are deleted, so only the final output remains.
    """
    docs = recipes.table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for _, stage in filter_stages:
            previous_cleanup = cleanup_stack.pop_all()
            with previous_cleanup, releasing_work():
                docs = cleanup_stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize_with_cleanup(spark, lambda: final_stage(spark, docs, sf_dir))
