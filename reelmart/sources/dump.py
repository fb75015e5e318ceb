"""Parse a SQL data dump into typed tables. The dump is read as text and never executed.

A dump contains ``INSERT INTO table [(columns)] VALUES (...),(...);`` statements, mixed with
comments and session statements such as ``SET`` or ``COMMIT``. Identifiers and keywords are
case-insensitive, and lines may end in LF or CRLF. Spark splits the files where a line ends in a
semicolon. Malformed input raises an error, so rows are never silently dropped.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    unhex,
    upper,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from reelmart.sources import files
from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.statements import QUOTED, reassemble_statements, strip_comments

# Field metadata key for the SQL literal to use when an insert omits the column.
DEFAULT_LITERAL = "default_literal"

# Possessive quantifiers avoid stack overflows when matching long strings or statements.
_NUMBER_PATTERN = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
_HEX_PATTERN = r"0x\p{XDigit}*+|[xX]'\p{XDigit}*+'"
_VALUE_PATTERN = (
    rf"(?s:{QUOTED}|{_HEX_PATTERN}|{_NUMBER_PATTERN}|(?i:NULL|TRUE|FALSE|DEFAULT))"
)
_ROW_PATTERN = rf"\(\s*+{_VALUE_PATTERN}(?:\s*+,\s*+{_VALUE_PATTERN})*+\s*+\)"
_IDENTIFIER_PATTERN = r"[`\"]?+\w++[`\"]?+"
_INSERT_PREFIX_PATTERN = (
    rf"\A(?i:INSERT\s++INTO)\s++(?:{_IDENTIFIER_PATTERN}\.)?+({_IDENTIFIER_PATTERN})\s*+"
    rf"(?:\(\s*+({_IDENTIFIER_PATTERN}(?:\s*+,\s*+{_IDENTIFIER_PATTERN})*+)\s*+\)\s*+)?+(?i:VALUES)\s*+"
)
_INSERT_PATTERN = (
    rf"{_INSERT_PREFIX_PATTERN}({_ROW_PATTERN}(?:\s*+,\s*+{_ROW_PATTERN})*+)\s*+;\z"
)
# Matches the next statement through its semicolon, or the remaining text if it is unterminated.
_STATEMENT_PATTERN = rf"(?s)\G\s*+((?:[^';]++|{QUOTED})*+;|.*+)"
_NON_DATA_PATTERN = r"\A(?:(?i:SET|USE|BEGIN|START|COMMIT|LOCK|UNLOCK)\b(?!(?is:.*\bINSERT\s))[^;]*+;|;?+)\z"

# Backslash escapes for control characters. Any other escaped character maps to itself.
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "b": "\b", "0": "\0", "Z": "\x1a"}

# Number of bytes read from the end of a file to detect line endings and truncation.
_TAIL_BYTES = 4 << 20
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst", ".lz4", ".snappy", ".deflate")


def read_dump(
    spark: SparkSession,
    path: str,
    schemas: Mapping[str, StructType],
    multiline: bool = False,
    skipped: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Eagerly read a dump and return a DataFrame for each declared table.

    Each statement must be on one line unless ``multiline`` is set. An insert into an undeclared
    table is an error unless the table is listed in ``skipped``. An omitted column takes its
    default, or null if it has none. A type mismatch, or a null in a non-nullable column, raises an
    error when that table is read.
    """
    normalised_schemas = {table.lower(): schema for table, schema in schemas.items()}
    raw_df = _rows(
        _read_statements(spark, path, multiline),
        normalised_schemas,
        [name.lower() for name in skipped],
    )
    staging_path = new_scratch_path(spark, "dump")
    # Partitioning by table would make every task sort and spill its rows. Dumps keep a table's
    # rows contiguous, so Parquet statistics already let the reader skip the other tables.
    files.compressed_writer(raw_df).parquet(staging_path)
    staged_df = spark.read.schema(raw_df.schema).parquet(staging_path)
    return {
        table: _parse_rows(staged_df.where(col("table") == table.lower()), schema)
        for table, schema in schemas.items()
    }


def _read_statements(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    def read_records(paths: str | list[str], separator: str | None) -> DataFrame:
        text = concat("value", lit(separator or "")).alias("text")
        raw_df = spark.read.text(paths, lineSep=separator, recursiveFileLookup=True)
        with_metadata_df = raw_df.select(
            text, "_metadata.file_path", "_metadata.file_block_start"
        )
        return with_metadata_df.toDF("text", "file", "block")

    records_df = read_records(path, None)
    if multiline:
        files_by_separator = defaultdict(list)
        for file_path in map(unquote, records_df.inputFiles()):
            files_by_separator[_detect_separator(spark, file_path)].append(file_path)
        record_dfs = (
            read_records(paths, separator)
            for separator, paths in files_by_separator.items()
        )
        records_df = reassemble_statements(
            reduce(DataFrame.union, record_dfs, records_df.limit(0))
        )
    statements = regexp_extract_all(
        strip_comments(col("text")), lit(_STATEMENT_PATTERN), 1
    )
    statement = explode(statements).alias("statement")
    return records_df.select("file", statement).where(
        ~col("statement").rlike(_NON_DATA_PATTERN)
    )


def _detect_separator(spark: SparkSession, path: str) -> str:
    """Detect a file's most common statement terminator. Statements using the other are split later.

    Also checks for truncation, as Spark cannot tell whether the last statement had a semicolon.
    """
    if path.endswith(_COMPRESSED_SUFFIXES):
        raise ValueError(
            f"bad dump file {path}: decompress a dump whose statements span lines"
        )
    tail = files.read_bytes(
        spark, path, max(0, files.size(spark, path) - _TAIL_BYTES), _TAIL_BYTES
    )
    stripped_tail = re.sub(
        rb"(?m)(^|(?<=;))[ \t]*((--|#).*|/\*.*\*/\s*$)", b"", tail
    ).rstrip()
    if (
        stripped_tail
        and not stripped_tail.endswith(b";")
        and not tail.rstrip().endswith(b");")
    ):
        raise ValueError(f"bad dump file {path}: its last statement is cut short")
    return max((";\n", ";\r\n"), key=lambda separator: tail.count(separator.encode()))


def _rows(
    statements_df: DataFrame, schemas: dict[str, StructType], skipped: list[str]
) -> DataFrame:
    """Explode inserts into rows with ``table`` and each declared column's raw ``value_<n>``."""
    statement = col("statement")
    table = col("table")

    def extract_identifiers(group: int) -> Column:
        matched_text = lower(regexp_extract(statement, _INSERT_PREFIX_PATTERN, group))
        return regexp_extract_all(matched_text, lit(r"\w+"), 0)

    declared_columns = coalesce(
        *(
            when(table == name, lit([*map(str.lower, schemas[name].names)]))
            for name in schemas
        )
    )
    values_clause = regexp_extract(statement, _INSERT_PATTERN, 3)
    parsed_df = statements_df.withColumns(
        {
            "table": get(extract_identifiers(1), 0),
            "listed": extract_identifiers(2),
            "body": values_clause,
        }
    ).withColumn("declared", declared_columns)
    insert_columns = when(size("listed") > 0, col("listed")).otherwise(col("declared"))
    rows = (
        when(
            col("body") == "",
            _parse_error("expected an insert of rows of values", statement),
        )
        .when(table.isin(skipped), array())
        .when(isnull("declared"), _parse_error("the table is not declared", statement))
        .when(
            size(array_intersect(insert_columns, "declared")) < size(insert_columns),
            _parse_error("a column is repeated or not declared", statement),
        )
        .otherwise(regexp_extract_all("body", lit(_ROW_PATTERN), 0))
    )
    positions = transform(
        "declared", lambda name: array_position(insert_columns, name).cast("int") - 1
    )
    # The single-element generator makes Spark compute the layout once per statement, not per row.
    layout = struct(
        positions.alias("places"),
        size(insert_columns).alias("width"),
        rows.alias("rows"),
    )
    values = regexp_extract_all("row", lit(_VALUE_PATTERN), 0).alias("values")
    count_error = _parse_error("a row has too many or too few values", col("row"))
    validated_values = when(size("values") == col("width"), col("values")).otherwise(
        count_error
    )
    max_columns = max(map(len, schemas.values()))
    value_columns = (
        get("values", get("places", n)).alias(f"value_{n}") for n in range(max_columns)
    )
    return (
        parsed_df.select("file", "table", inline(array(layout)))
        .select("file", "table", "places", "width", explode("rows").alias("row"))
        .select("*", values)
        .select("file", "table", "places", validated_values.alias("values"))
        .select("file", "table", *value_columns)
    )


def _parse_rows(raw_df: DataFrame, schema: StructType) -> DataFrame:
    def resolve_literal(index: int, field: StructField) -> Column:
        raw_value = col(f"value_{index}")
        explicit_value = when(~_is_keyword(raw_value, "DEFAULT"), raw_value)
        return coalesce(
            explicit_value, lit(field.metadata.get(DEFAULT_LITERAL, "NULL"))
        )

    literals = array(
        *(resolve_literal(index, field) for index, field in enumerate(schema))
    )
    return raw_df.select("file", explode(array(literals)).alias("row")).select(
        *(
            _parse_literal(col("row")[index], field)
            for index, field in enumerate(schema)
        )
    )


def _parse_literal(value: Column, field: StructField) -> Column:
    data_type = field.dataType
    is_quoted = value.startswith("'")
    unquoted = value.substr(lit(2), length(value) - 2)
    if isinstance(data_type, (StringType, BinaryType)):
        hex_digits = regexp_replace(value, r"\A0x|\A[xX]'|'\z", "")
        text = when(is_quoted, _unescape(unquoted).cast(data_type))
        typed_value = text.when(
            value.rlike(r"\A0?[xX]"), unhex(hex_digits).cast(data_type)
        )
    elif isinstance(data_type, (NumericType, BooleanType)):
        typed_value = when(is_quoted, unquoted).otherwise(value).try_cast(data_type)
    else:
        typed_value = when(is_quoted, unquoted).try_cast(data_type)
    validated_value = coalesce(
        typed_value,
        _parse_error(f"{field.name} must be {data_type.simpleString()}", value),
    )
    is_null = _is_keyword(value, "NULL") & lit(field.nullable)
    return when(~is_null, validated_value).alias(field.name)


def _is_keyword(value: Column, keyword: str) -> Column:
    return (octet_length(value) == len(keyword)) & (upper(value) == keyword)


def _unescape(text: Column) -> Column:
    # Terminate each escape sequence with a semicolon first, so an escaped backslash is not
    # misread as escaping the next character.
    delimited = regexp_replace(text, r"(?s)[\\'](.)", r"\\$1;")
    for letter, character in _ESCAPES.items():
        delimited = replace(delimited, lit(f"\\{letter};"), lit(character))
    has_escapes = text.contains("\\") | text.contains("'")
    return when(has_escapes, regexp_replace(delimited, r"(?s)\\(.);", "$1")).otherwise(
        text
    )


def _parse_error(message: str, text: Column) -> Column:
    excerpt = left(text, lit(200))
    return raise_error(
        format_string(f"bad dump file %s: {message}: %s", "file", excerpt)
    )
