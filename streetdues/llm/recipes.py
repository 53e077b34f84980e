"""Production configuration shared by the queries and the corpus pipeline: tables, holdout folds and tokenizer."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from streetdues.llm.language import LanguageModel, train_language_model
from streetdues.llm.packing import split_into_pieces
from streetdues.llm.quality import QualityModel, train_quality_model
from streetdues.llm.tokenizing import tokenize, get_vocabulary_path


class HoldoutFold(NamedTuple):
    """Rows held out from training, selected by ``crc32(str(doc_id)) % modulus == remainder``."""

    remainder: int
    modulus: int

    def holds(self) -> Column:
        """Return whether each row belongs to the fold. False for null ids."""
        return (crc32(col("doc_id").cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )


LANGUAGE_FOLD = HoldoutFold(1, 3)
QUALITY_FOLD = HoldoutFold(0, 5)
SCORING_FOLD = HoldoutFold(1, 5)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_language_model(documents: DataFrame) -> LanguageModel:
    return train_language_model(documents.filter(~LANGUAGE_FOLD.holds()))


def build_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    return train_quality_model(documents.filter(~QUALITY_FOLD.holds()), labels)


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize each document with byte-level BPE, append EOS id 0 and split into pieces that fit a sequence."""
    tokens = tokenize(documents, get_vocabulary_path("byte_bpe_50k.json"), end_id=0)
    return split_into_pieces(tokens).withColumn("ids_crc32", crc32("ids"))
