"""Queries that run each corpus operator on the full tables in a data directory and return easily compared results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    when,
)

from streetdues.llm import recipes
from streetdues.llm.decontamination import measure_contamination
from streetdues.llm.extraction import extract_main_text
from streetdues.llm.language import identify_languages
from streetdues.llm.packing import pack_pieces
from streetdues.llm.perplexity import train_mixing_model, score_mixing
from streetdues.llm.quality import score_quality
from streetdues.llm.recipes import table
from streetdues.llm.search import build_index, to_fixed_point, search_top_k
from streetdues.llm.simhash import find_near_duplicate_groups
from streetdues.llm.token_files import read_token_files, write_token_files
from streetdues.llm.tokenizing import tokenize, get_vocabulary_path, get_vocabulary_size
from streetdues.llm.unigrams import count_words, score_unigrams
from streetdues.llm.warc import read_archive, write_archive
from streetdues.operators.joins import salted_join
from streetdues.sources.scratch import new_scratch_path, materialize_to_parquet


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    contamination = measure_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive under ``target``, then read it back and summarize each record."""
    target = target or new_scratch_path(spark, "archive")
    write_archive(table(spark, data_dir, "pages"), target)
    payload_summary = struct(
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    response_id = coalesce("refers_to", "record_id").alias("holder")
    records = materialize_to_parquet(
        read_archive(spark, target).select(
            "page_id", "record_type", response_id, payload_summary.alias("held")
        )
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "holder", "page_id as holder_page", "held.*"
    )
    return salted_join(
        records, responses.distinct(), ["holder"], ["page_id"], "left"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("holder_page")).alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, with a fifth of the labels held out."""
    documents = table(spark, data_dir, "documents")
    scored = score_quality(
        documents,
        recipes.build_quality_model(documents, table(spark, data_dir, "labels")),
    )
    return scored.select(
        "doc_id", recipes.QUALITY_FOLD.holds().alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with context-mixing and unigram models, holding out a fifth from training."""
    documents = table(spark, data_dir, "documents")
    held_out = recipes.SCORING_FOLD.holds()
    train_df = documents.filter(~held_out)
    unigrams = count_words(train_df)
    mixing_model = train_mixing_model(train_df)
    scored = score_mixing(
        documents.select("doc_id", "text"),
        mixing_model,
        lambda df: score_unigrams(df, unigrams),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("mixed.log10_probability").alias("score"),
        "mixed.bits_per_byte",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Index all embeddings under ``target`` and return the top 10 matches for each ``vec_id`` divisible by 100."""
    target = target or new_scratch_path(spark, "vectors")
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", to_fixed_point("embedding").alias("vector")
    )
    build_index(vectors, target)
    return search_top_k(vectors.filter(col("vec_id") % 100 == 0), target)


def stored_token_ids(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each document's token ids under ``target``, then read them back and summarize them."""
    target = target or new_scratch_path(spark, "tokens")
    vocabulary_path = get_vocabulary_path("word_bpe_49k.json")
    tokens = tokenize(table(spark, data_dir, "documents"), vocabulary_path, end_id=2)
    write_token_files(tokens, target, get_vocabulary_size(vocabulary_path))
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each piece."""
    return pack_pieces(
        recipes.build_training_pieces(table(spark, data_dir, "documents")).drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third from training."""
    documents = table(spark, data_dir, "documents")
    predictions = identify_languages(documents, recipes.build_language_model(documents))
    return predictions.select(
        "doc_id",
        recipes.LANGUAGE_FOLD.holds().alias("held_out"),
        *predictions.columns[1:],
    )
