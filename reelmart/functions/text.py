"""String expressions for formatting names and labels and tokenising text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    split,
    substr,
    upper,
    when,
)

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate a first and last name, separated by a space."""
    return concat(first, lit(" "), last)


def capitalised(text: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest.

    Unlike ``initcap``, this treats the whole string as one word, even with spaces or hyphens.
    """
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def truncate_label(text: Column, max_length: int) -> Column:
    """Truncate a chart label to ``max_length`` characters, appending an ellipsis if shortened."""
    truncated = concat(left(text, lit(max_length)), lit("…"))
    return when(length(text) > max_length, truncated).otherwise(text)


def words(text: Column | str) -> Column:
    """Tokenise text into lower-case runs of Unicode letters and digits, preserving order."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def split_comma_separated(text: Column) -> Column:
    """Split a string on commas. An empty string gives an empty array, and null stays null."""
    return when(text == "", array()).otherwise(split(text, ","))
