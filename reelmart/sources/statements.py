"""Split SQL scripts in parallel while keeping statements, string literals and comments intact.

Spark splits a file into records at every line ending in a semicolon, even inside quotes or
comments. How a record parses depends on its initial lexer state, of which there are only four.
Each record is therefore evaluated from all four states, and the resulting transition tables are
composed in file order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelmart.operators.ordering import (
    preceding_rows_window,
    with_preceding_max,
    with_preceding_sums,
)
from reelmart.sources.scratch import materialize

# Possessive quantifiers prevent a regex stack overflow on long input.
QUOTED = r"'[^'\\]*+(?:(?:\\.|'')[^'\\]*+)*+'"
_COMMENT = r"(?:--|#)[^\n]*+|/\*.*?\*/"
_TOKEN = rf"[^';/#-]++|/(?!\*)|-(?!-)|{QUOTED}|{_COMMENT}"
_COMPLETE_STATEMENTS = rf"(?s)\A(?:(?:{_TOKEN})*+;)*+(?:\s++|{_COMMENT})*+\z"
_UNCLOSED_DELIMITER = rf"(?s)\A(?:{_TOKEN}|;)*+(.?)"

# Prefixes that put the lexer in each state: between statements, in a statement, quotes or comment.
_STATE_PREFIXES = ("", "x", "'", "/*")
_BETWEEN, _IN_STATEMENT, _IN_QUOTES, _IN_COMMENT = _STATES = list(
    range(len(_STATE_PREFIXES))
)
_POSITION_COLUMNS = ["block", "serial"]


def strip_comments(text: Column) -> Column:
    """Replace SQL comments with whitespace, preserving string literals."""
    has_comment_marker = text.contains("--") | text.contains("#") | text.contains("/*")
    stripped = regexp_replace(text, rf"(?s)({QUOTED})|{_COMMENT}", "$1 ")
    return when(has_comment_marker, stripped).otherwise(text)


def reassemble_statements(records_df: DataFrame) -> DataFrame:
    """Concatenate records split inside a statement or comment, returning ``file`` and ``text``.

    ``records_df`` must be a scan in file order, with ``block`` holding the offset of each record's
    file split. Files that were split only at statement boundaries are not shuffled.
    """
    fragmented_files_df = (
        records_df.where(~col("text").rlike(_COMPLETE_STATEMENTS))
        .select("file")
        .distinct()
    )
    is_fragmented = col("file").isin(
        [row.file for row in fragmented_files_df.collect()]
    )
    intact_df = records_df.where(~is_fragmented).select("file", "text")
    fragments_df = records_df.where(is_fragmented)
    if fragments_df.isEmpty():
        return intact_df
    transitions = array(
        *(_get_end_state(concat(lit(prefix), "text")) for prefix in _STATE_PREFIXES)
    )
    new_columns = {"serial": monotonically_increasing_id(), "moves": transitions}
    materialized_df = materialize(fragments_df.withColumns(new_columns))
    sorted_fragments = sort_array(collect_list(struct(*_POSITION_COLUMNS, "text")))[
        "text"
    ]
    reassembled_df = (
        materialized_df.join(_number_statements(materialized_df.drop("text")), "serial")
        .groupBy("file", "statement")
        .agg(array_join(sorted_fragments, "").alias("text"))
    )
    return intact_df.union(reassembled_df.drop("statement"))


def _get_end_state(text: Column) -> Column:
    unclosed_delimiter = regexp_extract(text, _UNCLOSED_DELIMITER, 1)
    return (
        when(text.rlike(_COMPLETE_STATEMENTS), _BETWEEN)
        .when(unclosed_delimiter == "'", _IN_QUOTES)
        .when(unclosed_delimiter == "/", _IN_COMMENT)
        .otherwise(_IN_STATEMENT)
    )


def _number_statements(records_df: DataFrame) -> DataFrame:
    """For each ``serial``, count earlier records in its file that end at a statement boundary."""

    def apply_transitions(transitions: Column, initial_state: Column) -> Column:
        return aggregate(
            transitions, initial_state, lambda state, transition: get(transition, state)
        )

    def append_next_state(states: Column, transition: Column) -> Column:
        return array_append(states, get(transition, element_at(states, -1)))

    # Most records are identity transitions. Apply the rest sequentially within each file split.
    state_changes = sort_array(collect_list(struct("serial", "moves"))).alias("turns")
    blocks_df = (
        records_df.where(col("moves") != lit(_STATES))
        .groupBy("file", "block")
        .agg(state_changes)
    )
    block_transition = transform(
        lit(_STATES), lambda state: apply_transitions(col("turns.moves"), state)
    )
    preceding_transitions = collect_list("across").over(
        preceding_rows_window(["file"], "block")
    )
    state_history = aggregate(
        "turns.moves",
        array(apply_transitions(col("before"), lit(_BETWEEN))),
        append_next_state,
    )
    end_states = F.slice(state_history, 2, size("turns")).alias("state")
    end_states_df = (
        blocks_df.withColumn("across", block_transition)
        .withColumn("before", preceding_transitions)
        .select(inline(arrays_zip(col("turns.serial").alias("serial"), end_states)))
    )
    state_change = when(isnotnull("state"), struct(*_POSITION_COLUMNS, "state"))
    joined_df = records_df.join(end_states_df, "serial", "left")
    forward_filled_df = with_preceding_max(
        joined_df, ["file"], _POSITION_COLUMNS, state_change, "turn"
    )
    is_boundary = (coalesce("state", "turn.state", lit(_BETWEEN)) == _BETWEEN).cast(
        "int"
    )
    return with_preceding_sums(
        forward_filled_df, ["file"], _POSITION_COLUMNS, statement=is_boundary
    ).select("serial", "statement")
