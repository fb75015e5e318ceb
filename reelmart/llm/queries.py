"""Queries that apply each corpus operator to a full table from a directory of Parquet tables."""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from reelmart.llm import (
    alignment,
    credentials,
    embeddings,
    language,
    licenses,
    lines,
    minhash,
    packing,
    quality,
    sentence_pieces,
    spelling,
    warc,
)
from reelmart.llm.columns import text_or_empty
from reelmart.llm.corpus import (
    BYTE_TOKENIZER,
    MIN_QUALITY,
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from reelmart.llm.nn_descent import NNDescent
from reelmart.settings import AS_OF
from reelmart.sources.scratch import resolve_output_path


def sentence_piece_ids(
    spark: SparkSession, source_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, source_dir, "documents")
    encoded = sentence_pieces.encode(
        docs, model_path or resolve_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", size("ids").alias("n_tokens"), "ids", "round_trip")


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licences named or quoted in each document, with their positions."""
    scanned = licenses.scan(read_table(spark, source_dir, "documents"))
    return scanned.select(
        "doc_id", size("findings").alias("n_findings"), "licenses", "findings"
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and flagging the rest as ``held_out``."""
    docs = read_table(spark, source_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = language.train(docs.where(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(
    spark: SparkSession, source_dir: str, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Score each document's quality, training on the 80% of labels that are not ``held_out``."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(0, 5)
    network = quality.train(
        docs, read_table(spark, source_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int")
    return quality.score(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its ids."""
    docs = read_table(spark, source_dir, "documents")
    pieces = packing.tokenize_and_split(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def archived_pages(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = datetime.combine(AS_OF, time()),
) -> DataFrame:
    """Write the pages as WARC archives, then read the records back and describe them."""
    archive_dir = resolve_output_path(spark, output_dir, "archives")
    warc.write_pages(read_table(spark, source_dir, "pages"), archive_dir, captured_at)
    return warc.describe_pages(warc.read_records(spark, archive_dir))


def near_duplicate_documents(
    spark: SparkSession, source_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate cluster, based on five-word shingles."""
    return minhash.near_duplicates(read_table(spark, source_dir, "documents"), percent)


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the standalone kinds."""
    scanned = credentials.scan(read_table(spark, source_dir, "documents"))
    base_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_embeddings(
    spark: SparkSession, source_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster, based on cosine similarity."""
    vectors = read_table(spark, source_dir, "embeddings")
    return embeddings.near_duplicates(vectors, NNDescent(threshold))


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vocabulary word with the more frequent spelling it may be a variant of."""
    words = spelling.extract_words(read_table(spark, source_dir, "documents"))
    return spelling.group_variants(spelling.build_vocabulary(words))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop repeated lines and return each document's line counts and remaining text's digest."""
    cleaned = lines.drop_repeated_lines(read_table(spark, source_dir, "documents"))
    digest = sha2(text_or_empty("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def token_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align each document's two tokenisations and return alignment and link frequency metrics."""
    docs = read_table(spark, source_dir, "documents")
    aligned = alignment.align(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        resolve_tokenizer_path(PIECE_MODEL),
    )
    sizes = (size(f"{side}_ids").cast("long").alias(f"n_{side}") for side in "ab")
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    summary = aligned.select(
        "doc_id", *sizes, "n_groups", "links", digest.alias("groups_sha256")
    )
    return alignment.weigh_links(summary).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
