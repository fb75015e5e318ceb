"""Corpus table and tokenizer paths, and quality and language score thresholds."""

import os

from pyspark.sql import DataFrame, SparkSession

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

# Set below 0.5 because dropping a good document costs more than keeping a poor one.
MIN_QUALITY = 0.3
MIN_LANGUAGE_SCORE = 0.5


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from Parquet."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
