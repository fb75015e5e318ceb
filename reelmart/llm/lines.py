"""Deduplicate boilerplate lines, such as menus and notices, across documents.

Uses only built-in Spark functions. Lines are shuffled as 128-bit hashes with their positions. Only
texts with lines to drop are shuffled, once, for the join with those positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    nvl2,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.columns import ascii_lower, text_or_empty, temp_column_name
from reelmart.operators.joins import SALT, HotKeys
from reelmart.operators.membership import split_by_bloom_filter
from reelmart.sources.scratch import materialize, releasing_steps

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ("high", "low")


def drop_repeated_lines(
    docs: DataFrame, shortest: int = 20, min_documents: int = 3, text: str = "text"
) -> DataFrame:
    """Remove repeated lines and add ``n_lines`` (the original line count) and ``n_dropped``.

    Text is split on line feeds. Lines are normalized for comparison by trimming ASCII whitespace
    and lowercasing A to Z. A normalized line of at least ``shortest`` code points that appears in
    at least ``min_documents`` documents is kept only in the one with the largest ``doc_id``. All
    other lines keep their content and order.

    A null or empty text counts as one empty line and is left unchanged. A text with every line
    removed becomes empty. Rows with the same ID count as one document, so a line is kept or dropped
    in all of them. Rows with a null ID also count as one document, ranked below all others.
    Existing count columns are overwritten, and empty input returns no rows.
    """
    row_key_col = temp_column_name()
    drop_positions_col = temp_column_name()
    lines_col = temp_column_name()
    content = text_or_empty(text)
    keyed_df = docs.withColumn(
        row_key_col, struct("doc_id", xxhash64(content).alias("variant"))
    )
    texts = keyed_df.select(f"{row_key_col}.*", content.alias("text"))
    drop_positions_df = _find_positions_to_drop(texts, shortest, min_documents).toDF(
        row_key_col, drop_positions_col
    )

    keep_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), drop_positions_col
    )
    cleaned_text = array_join(
        transform(keep_positions, lambda position: get(lines_col, position)), "\n"
    )
    output_columns = {
        text: nvl2(drop_positions_col, cleaned_text, col(text).cast("string")),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": zeroifnull(array_size(drop_positions_col)).cast("long"),
    }
    candidates_df, unaffected_df = split_by_bloom_filter(
        keyed_df, drop_positions_df.select(f"{row_key_col}.doc_id"), "doc_id"
    )
    joined_df = candidates_df.join(drop_positions_df, row_key_col, "left").unionByName(
        unaffected_df, allowMissingColumns=True
    )
    return (
        joined_df.withColumn(lines_col, _split_lines(content))
        .withColumns(output_columns)
        .drop(row_key_col, drop_positions_col, lines_col)
    )


@releasing_steps
def _find_positions_to_drop(
    texts: DataFrame, shortest: int, min_documents: int
) -> DataFrame:
    """Return the line positions to drop for each affected (``doc_id``, ``variant``) key."""
    line_hashes_df = materialize(_hash_lines(texts, shortest))
    repeated_df = materialize(
        line_hashes_df.select(*_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(col("documents") >= min_documents)
    )
    hot_keys = HotKeys.of(line_hashes_df, "high")
    return (
        hot_keys.spread(line_hashes_df, struct("doc_id", "variant"))
        .join(hot_keys.repeat(repeated_df), [*_HASH_COLUMNS, SALT])
        .where(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(struct("doc_id", "variant").alias("row"))
        .agg(collect_set("position").alias("positions"))
    )


def _hash_lines(texts: DataFrame, shortest: int) -> DataFrame:
    exploded_lines = posexplode(_split_lines(col("text"))).alias("position", "line")
    trimmed_line = btrim("line", lit(_WHITE_SPACE))
    key = col("key")
    hash_columns = (xxhash64(lit(name), key).alias(name) for name in _HASH_COLUMNS)
    return (
        texts.select("doc_id", "variant", exploded_lines)
        .where(length(substring(trimmed_line, 1, shortest)) >= shortest)
        .withColumn("key", ascii_lower(trimmed_line))
        .select("doc_id", "variant", "position", *hash_columns)
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")
