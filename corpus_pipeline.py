"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. Each result is materialized as Parquet, so
losing an executor requires recomputing at most part of one stage.

Every stage processes texts without truncation and returns no rows for empty input. All stages
except the last preserve their input columns, regardless of column name.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct

from reelmart.llm import credentials, language, minhash, packing, quality
from reelmart.llm.corpus import (
    MIN_LANGUAGE_SCORE,
    MIN_QUALITY,
    WORD_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from reelmart.llm.tasks import limit_batch_bytes
from reelmart.llm.worker_memory import shrink_executor_heaps
from reelmart.sources.scratch import materialize

log = logging.getLogger(__name__)

# Lower than the limits for a standalone operator, because all five stages share the same executors.
_BATCH_BYTES = 512 << 10
_CACHE_BYTES = 16 << 20


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and filter out low-scoring documents.

    Null text is scored as empty text, the threshold is inclusive, and duplicate rows are kept or
    dropped together. If there are no labels, all documents are kept.
    """
    _release_memory(spark)
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score(_nest_document(docs), model)
    return scored.where(col("score") >= MIN_QUALITY).select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus and filter out low-confidence documents.

    Texts that are null or have no letters are dropped. Duplicate rows are kept or dropped together.
    A null ``lang`` is filled with the prediction, with ties broken alphabetically; existing values
    are preserved. If no text has a ``lang`` to train on, a warning is logged and all texts that
    contain a letter are kept.
    """
    _release_memory(spark)
    model = language.train(docs)
    if not model.languages:
        log.warning("no text has a lang to learn from, so no language is rejected")
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = language.identify_language(_nest_document(docs), model)
    document = col("document").withField("lang", coalesce("document.lang", "lang_pred"))
    accepted = predictions.where(col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.select(document.alias("document")).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Rows that share an id are deduplicated to one. Rows with a null id or no words are never
    treated as duplicates.
    """
    _release_memory(spark)
    return minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates. Null text stays null and keeps its ``n_chars`` value.
    """
    _release_memory(spark)
    redacted = credentials.redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text"), "n_chars").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents, split the token ids into chunks and pack the chunks into sequences.

    Null or empty text yields one chunk containing the EOS token. Every row is packed, even if its
    id is null or duplicated. Chunks of equal length are interchangeable and placed in any order.
    """
    _release_memory(spark)
    chunks = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), memo_bytes=_CACHE_BYTES
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the final stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _release_memory(spark: SparkSession) -> None:
    """Cap the batch size and shrink executor heaps so memory does not accumulate across stages."""
    limit_batch_bytes(spark, _BATCH_BYTES)
    shrink_executor_heaps(spark)


def _nest_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct so an input ``score`` column is not overwritten."""
    return docs.select(struct("*").alias("document"), "text")
