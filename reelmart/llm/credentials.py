"""Detect and redact secrets, linking related credential parts, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
specific enough to be reported on their own. Weak patterns, such as a username, a URL or a
40-character Base64 string, are reported only if a complementary part occurs anywhere in the same
scope: an identifier or endpoint needs a secret, and a secret needs an identifier or endpoint.
"""

from codecs import BOM_UTF32_BE
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    explode,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.columns import text_or_empty, temp_column_name
from reelmart.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialRule(NamedTuple):
    """Detection rule for a credential part. ``value_group`` captures the value and must end the match.

    Matching is leftmost and non-overlapping. Matches whose value is shorter than ``shortest`` are
    filtered out afterwards. ``cues`` is an optional substring prefilter, far cheaper than the regex:
    the rule is skipped for any text that contains none of the substrings.
    """

    kind: str
    role: str | None
    strong: bool
    pattern: str
    cues: tuple[str, ...] = ()
    value_group: int = 0
    shortest: int = 1


def _make_assignment_rule(
    kind: str,
    role: str,
    strong: bool,
    key_pattern: str,
    value_pattern: str,
    shortest: int = 1,
) -> CredentialRule:
    """Build a case-insensitive rule that matches ``key=value`` or ``key: value`` assignments."""
    pattern = rf"""(?i)({key_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""
    return CredentialRule(kind, role, strong, pattern, (":", "="), 2, shortest)


_BASE64_CHAR = "[A-Za-z0-9+/]"
# Avoid matching a key name as the suffix of a longer word, such as "bypass" or "ghost".
_at_word_start = "(?<![a-z])(?:{})".format

RULES = (
    _make_assignment_rule(
        "assign",
        SECRET,
        True,
        "password|passwd|secret|token|api_?key",
        r"[\w+/.=-]+",
        6,
    ),
    CredentialRule("access", IDENTIFIER, True, "AKIA[A-Z0-9]{16,}", ("AKIA",)),
    CredentialRule("hex", SECRET, True, "[0-9a-f]{24,}"),
    CredentialRule(
        "url_password", SECRET, True, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", ("://",), 1
    ),
    _make_assignment_rule(
        "user",
        IDENTIFIER,
        False,
        _at_word_start("user|user_?name|login|client_?id"),
        r"[\w.@+-]+",
    ),
    _make_assignment_rule(
        "passcode",
        SECRET,
        False,
        _at_word_start("password|passwd|pass|pwd|pin"),
        r"[^\s\"',;]+",
        3,
    ),
    # A bare key is only reported with a complementary part, so prefilter on those parts' cues.
    CredentialRule(
        "key",
        SECRET,
        False,
        f"(?<!{_BASE64_CHAR}){_BASE64_CHAR}{{40}}(?!{_BASE64_CHAR})",
        (":", "=", "AKIA"),
    ),
    CredentialRule(
        "url", ENDPOINT, False, r"://(?:[^\s/@]++@)?([\w.-]+(?::\d+)?)", ("://",), 1
    ),
    _make_assignment_rule(
        "host",
        ENDPOINT,
        False,
        _at_word_start("host|server|endpoint"),
        r"[\w.-]++(?::\d+)?(?!:/)",
    ),
)

# A blank line or a section header ends a scope.
_SCOPE_BREAK = CredentialRule("scope", None, False, r"\n[ \t\r]*+(?:\n|\[[^\]\n]++\])")


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``spans`` column of credential parts found in the full text, sorted by start, then rule.

    Each span has ``start``, ``kind``, ``role``, ``strong``, ``value_start``, ``end`` and ``linked``
    (whether a complementary part occurs in the same scope, at any distance). Offsets are zero-based
    code points, with ``end`` exclusive. Parts have no maximum length. Spans of different kinds may
    overlap, but a weak span is dropped if a strong span has the same value range.

    Null or empty text has no spans. ``doc_id`` is only used to distribute duplicate texts across
    tasks, so it may be null or non-unique. An existing ``spans`` column is overwritten, and empty
    input returns no rows.
    """
    return _with_spans(docs, text, "spans")


def redact(
    docs: DataFrame, text: str = "text", placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace the values of reported secrets and identifiers with ``placeholder``.

    Overlapping or adjacent values are merged into one placeholder. Other text, including nulls, is
    unchanged. All columns and rows are preserved, including duplicates. Empty input returns no rows.
    """
    spans_col = temp_column_name()
    sensitive_spans = F.filter(spans_col, lambda span: span.role != ENDPOINT)
    value_ranges = sort_array(
        transform(sensitive_spans, lambda span: array(span.value_start, span.end))
    )
    redacted_text = when(
        size(sensitive_spans) > 0, _replace_ranges(col(text), value_ranges, placeholder)
    )
    scanned_df = _with_spans(docs, text, spans_col)
    return scanned_df.withColumn(text, redacted_text.otherwise(col(text))).drop(
        spans_col
    )


def _with_spans(docs: DataFrame, text: str, output_col: str) -> DataFrame:
    join_key_col = temp_column_name()
    spans_col = temp_column_name()
    keyed_df = docs.withColumn(
        join_key_col, struct(xxhash64("doc_id"), xxhash64(text_or_empty(text)))
    )
    texts_df = keyed_df.select(
        col(join_key_col).alias("doc"), text_or_empty(text).alias("text")
    )
    parts_df = materialize(_parts(texts_df))
    fields = ("kind", "role", "strong", "value_start", "end", "linked")
    sorted_spans = sort_array(collect_list(struct("start", "rule", *fields)))
    has_strong_match = F.max("strong").over(
        Window.partitionBy("doc", "value_start", "end")
    )
    spans_df = (
        parts_df.withColumn("linked", _has_complement())
        .withColumn("reported", col("strong") | (col("linked") & ~has_strong_match))
        .where("reported")
        .groupBy(col("doc").alias(join_key_col))
        .agg(
            transform(sorted_spans, lambda span: span.dropFields("rule")).alias(
                spans_col
            )
        )
    )
    scanned_df = keyed_df.join(spans_df, join_key_col, "left")
    return scanned_df.withColumn(output_col, coalesce(spans_col, array())).drop(
        join_key_col, spans_col
    )


def _parts(texts_df: DataFrame) -> DataFrame:
    """Return one row per rule match, with its offsets and scope.

    Spark returns matches and the gaps between them, but not their offsets. Only the lengths are
    shuffled, and a running sum per document and rule converts them to offsets.
    """
    rules = (*RULES, _SCOPE_BREAK)
    lengths_by_rule = array(
        *(_extract_match_lengths(col("text"), rule) for rule in rules)
    )
    # The explode blocks filter pushdown, which would evaluate every pattern a second time.
    matches_df = (
        texts_df.select("doc", explode(array(lengths_by_rule)).alias("by_rule"))
        .where(size(flatten(F.slice("by_rule", 1, len(RULES)))) > 0)
        .distinct()
        .select("doc", posexplode("by_rule").alias("rule", "matches"))
        .select("doc", "rule", posexplode("matches").alias("place", "match"))
    )

    def get_rule_field(field: str) -> Column:
        return lit([getattr(rule, field) for rule in rules])[col("rule")].alias(field)

    match = col("match")
    running_window = Window.partitionBy("doc", "rule").orderBy("place")
    end = F.sum(match["gap"] + match["whole"]).over(running_window)
    offsets_df = matches_df.repartition("doc").select(
        "doc",
        "rule",
        *map(get_rule_field, ("kind", "role", "strong", "shortest")),
        (end - match["whole"]).alias("start"),
        (end - match["value"]).alias("value_start"),
        end.alias("end"),
    )
    is_scope_break = col("role").isNull()
    scope_id = count_if(is_scope_break).over(Window.partitionBy("doc").orderBy("start"))
    meets_min_length = col("end") - col("value_start") >= col("shortest")
    return (
        offsets_df.withColumn("scope", scope_id)
        .where(~is_scope_break & meets_min_length)
        .drop("shortest")
    )


def _extract_match_lengths(text: Column, rule: CredentialRule) -> Column:
    """Return the lengths of the preceding ``gap``, ``whole`` match and ``value`` for each match."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.value_group).alias("value"),
    )
    lengths = transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        lambda segment: struct(
            *(
                length(segment[field]).alias(field)
                for field in ("gap", "whole", "value")
            )
        ),
    )
    passes_prefilter = reduce(or_, map(text.contains, rule.cues), lit(not rule.cues))
    return when(passes_prefilter & text.rlike(rule.pattern), lengths).otherwise(array())


def _has_complement() -> Column:
    """Return whether each part has a complementary part in the same scope.

    The two values must not overlap, or a value could link to itself, such as a hostname containing
    a hex string. Comparing against the scope's minimum end and maximum start offsets checks this
    without a self-join.
    """
    scope_window = Window.partitionBy("doc", "scope")
    is_secret = col("role") == SECRET

    def has_non_overlapping_part(condition: Column) -> Column:
        min_end = F.min(when(condition, col("end"))).over(scope_window)
        max_start = F.max(when(condition, col("value_start"))).over(scope_window)
        return (min_end <= col("value_start")) | (max_start >= col("end"))

    is_linked = when(is_secret, has_non_overlapping_part(~is_secret)).otherwise(
        has_non_overlapping_part(is_secret)
    )
    return coalesce(is_linked, lit(False))


def _replace_ranges(text: Column, ranges: Column, placeholder: str) -> Column:
    """Replace sorted ``[start, end]`` ranges with ``placeholder``, merging any that overlap or touch."""
    starts = transform(ranges, lambda bounds: bounds[0])
    ends = sort_array(transform(ranges, lambda bounds: bounds[1]))
    # With starts and ends sorted independently, each gap runs from one end to the next start.
    gaps = arrays_zip(
        array_prepend(ends, 0).alias("first"),
        array_append(starts, length(text)).alias("end"),
    )

    def build_redacted_text(inputs: Column) -> Column:
        utf32_bytes = inputs["wide"]
        all_gaps = inputs["gaps"]
        edge_indices = (lit(0), size(all_gaps) - 1)
        retained_gaps = F.filter(
            all_gaps, lambda gap, i: (gap["first"] < gap["end"]) | i.isin(*edge_indices)
        )
        segments = transform(
            retained_gaps,
            lambda gap: _slice_code_points(utf32_bytes, gap["first"], gap["end"]),
        )
        return array_join(segments, placeholder)

    # UTF-32 is fixed-width, so slicing doesn't scan the text. The single-element array ensures the
    # text is encoded only once.
    input_struct = struct(encode(text, "UTF-32").alias("wide"), gaps.alias("gaps"))
    return transform(array(input_struct), build_redacted_text)[0]


def _slice_code_points(utf32_bytes: Column, start: Column, end: Column) -> Column:
    byte_slice = substring(
        utf32_bytes, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
    )
    return decode(concat(lit(BOM_UTF32_BE), byte_slice), "UTF-32")
