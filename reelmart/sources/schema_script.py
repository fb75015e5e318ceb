"""Parse a SQL DDL script into Spark schemas with column defaults.

A restore only needs the column definitions in ``CREATE TABLE`` statements. Script size depends on
the number of tables rather than rows, so the whole script is collected to the driver.
"""

import re
from datetime import datetime, time

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
)

from reelmart.settings import AS_OF
from reelmart.sources.dump import DEFAULT_LITERAL
from reelmart.sources.schemas import DATE, BOOLEAN, ID, INTEGER, TIMESTAMP, TEXT

# Space-separated SQL type names, mapped to the corresponding Spark type.
_TYPES = {
    "BIGINT": ID,
    "INT INTEGER MEDIUMINT SMALLINT TINYINT YEAR": INTEGER,
    "DOUBLE FLOAT REAL": DoubleType(),
    "BOOL BOOLEAN": BOOLEAN,
    "CHAR VARCHAR TINYTEXT TEXT MEDIUMTEXT LONGTEXT CLOB ENUM SET": TEXT,
    "BINARY VARBINARY TINYBLOB BLOB MEDIUMBLOB LONGBLOB": BinaryType(),
    "DATE": DATE,
    "DATETIME TIMESTAMP": TIMESTAMP,
}

_QUOTED = r"'(?:[^'\\]|\\.|'')*'"
_COMMENT = re.compile(rf"({_QUOTED})|(?:--|#)[^\n]*|/\*.*?\*/", re.S)
_ROUTINES = re.compile(r"^DELIMITER\s+\S+.*?^DELIMITER\s+;\s*$", re.S | re.M | re.I)
_IGNORED_STATEMENT = re.compile(
    r"$|(SET|USE|COMMIT|DROP)\b|CREATE\s+(?!TABLE\b)\w", re.I
)
_CREATE_TABLE = re.compile(
    r"(?is)CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?[`\"]?(\w+)[`\"]?\s*\((.*)\)"
)
_CONSTRAINT = re.compile(
    r"(PRIMARY|FOREIGN|UNIQUE|KEY|INDEX|FULLTEXT|SPATIAL|CONSTRAINT|CHECK)\b", re.I
)
_COLUMN = re.compile(
    r"[`\"]?(\w+)[`\"]?\s+(\w+)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?(.*)", re.S
)
_OPTION = re.compile(
    rf"(?is){_QUOTED}|\b(UNSIGNED|NOT\s+NULL)\b|\bDEFAULT\s+({_QUOTED}|\S+)"
)
_CURRENT_TIME_FUNCTION = re.compile(
    r"(?i)\(?(CURRENT_TIMESTAMP|CURRENT_DATE|LOCALTIME(STAMP)?|NOW)(\(\d?\))?\)?"
)

RESTORED_AT = datetime.combine(AS_OF, time())


def read_schemas(
    spark: SparkSession, path: str, restored_at: datetime = RESTORED_AT
) -> dict[str, StructType]:
    """Read table schemas from the scripts at ``path``, lowercasing table and column names.

    Session statements, views, indexes and routines are ignored. Any other statement is an error.
    Current-time defaults, such as CURRENT_TIMESTAMP, resolve to ``restored_at``.
    """
    schemas = {}
    for (script,) in spark.read.text(
        path, wholetext=True, recursiveFileLookup=True
    ).collect():
        stripped_script = _ROUTINES.sub(
            "", _COMMENT.sub(lambda match: match[1] or " ", script)
        )
        for statement in _split_top_level(stripped_script, ";"):
            if table_match := _CREATE_TABLE.match(statement):
                column_defs = [
                    part
                    for part in _split_top_level(table_match[2], ",")
                    if not _CONSTRAINT.match(part)
                ]
                schemas[table_match[1].lower()] = StructType(
                    [_column(c, restored_at) for c in column_defs]
                )
            elif not _IGNORED_STATEMENT.match(statement):
                raise ValueError(f"bad schema script: cannot read {statement[:200]}")
    if not schemas:
        raise ValueError(f"bad schema script: {path} declares no table")
    return schemas


def _split_top_level(text: str, separator: str) -> list[str]:
    """Split text on each separator outside quotes and parentheses."""
    parts, start, depth = [], 0, 0
    for token in re.finditer(rf"{_QUOTED}|[(){separator}]", text, re.S):
        depth += {"(": 1, ")": -1}.get(token[0], 0)
        if token[0] == separator and not depth:
            parts.append(text[start : token.start()].strip())
            start = token.end()
    if depth:
        raise ValueError(
            f"bad schema script: unbalanced brackets in {text[start:].strip()[:200]}"
        )
    return [*parts, text[start:].strip()]


def _column(definition: str, restored_at: datetime) -> StructField:
    if not (column_match := _COLUMN.match(definition)):
        raise ValueError(
            f"bad schema script: cannot read the column {definition[:200]}"
        )
    name, type_name, precision, scale, options_text = column_match.groups()
    options = _OPTION.findall(options_text)
    flags = {" ".join(flag.upper().split()) for flag, _ in options}
    defaults = (
        f"'{restored_at}'" if _CURRENT_TIME_FUNCTION.fullmatch(text) else text
        for _, text in options
        if text
    )
    metadata = {DEFAULT_LITERAL: default for default in defaults}
    if type_name.upper() in ("DECIMAL", "NUMERIC"):
        data_type = DecimalType(int(precision or 10), int(scale or 0))
    else:
        data_type = _parse_simple_type(type_name.upper(), "UNSIGNED" in flags)
    return StructField(name.lower(), data_type, "NOT NULL" not in flags, metadata)


def _parse_simple_type(type_name: str, unsigned: bool) -> DataType:
    if unsigned and type_name in ("INT", "INTEGER"):
        return ID
    for type_names, data_type in _TYPES.items():
        if type_name in type_names.split():
            return data_type
    raise ValueError(f"bad schema script: unknown type {type_name}")
