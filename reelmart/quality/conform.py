"""Parse JSON records and conform them to a table's declared schema and defaults."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    nvl2,
    regexp_replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, IntegralType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+(?=[\s,}])"
_NEXT_NUMBER_PATTERN = rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{_NUMBER_PATTERN}))*+:\s*+)({_NUMBER_PATTERN})'


def conform_to_schema(
    df: DataFrame,
    json_col: Column,
    schema: StructType,
    defaults: Mapping[str, str],
    required: Collection[str] = (),
) -> DataFrame:
    """Parse a JSON object into the columns of ``schema``, listing failed fields in ``invalid``.

    A missing field takes its default, while an explicit null stays null. Numbers may be quoted and
    are rounded half up. A field is invalid if it cannot be cast to its type, or is ``required`` and
    null. If the record is not a single JSON object, ``invalid`` contains only "json".
    """
    json_fields = col("members")

    def get_or_default(name: str) -> Column:
        value = when(map_contains_key(json_fields, name), json_fields[name])
        return value.otherwise(lit(defaults.get(name))).alias(name)

    raw_values = col("texts")
    invalid = array(
        *(
            when(
                (lit(name in required) | raw_values[name].isNotNull()) & isnull(name),
                name,
            )
            for name in schema.names
        )
    )
    return (
        _with_json_fields(df, json_col)
        .withColumn("texts", struct(*map(get_or_default, schema.names)))
        .withColumns(
            {
                field.name: _cast_to_type(raw_values[field.name], field.dataType)
                for field in schema
            }
        )
        .withColumn("invalid", nvl2(json_fields, array_compact(invalid), lit(["json"])))
        .drop("members", "texts")
    )


def with_json_keys(df: DataFrame, json_col: Column) -> DataFrame:
    """Add a ``named`` column listing the JSON object's keys, including those with null values."""
    return (
        _with_json_fields(df, json_col)
        .withColumn("named", map_keys("members"))
        .drop("members")
    )


def _with_json_fields(df: DataFrame, json_col: Column) -> DataFrame:
    """Parse each record into a ``members`` string map, or null if it is not a single JSON object.

    Spark parses unquoted numbers as doubles, which would cause double rounding, so they are quoted
    first. It also ignores content after the first value. To detect trailing content, the record is
    wrapped in an array with a sentinel, and is valid only if the second element is that sentinel.
    """
    sentinel = xxhash64(json_col).cast("string")
    quoted_json = regexp_replace(json_col, _NEXT_NUMBER_PATTERN, '$1"$2"')
    json_array = format_string('[%s,{"marker":"%s"}]', quoted_json, sentinel)
    parsed = from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    json_fields = when(get("parsed", 1)["marker"] == sentinel, get("parsed", 0))
    return (
        df.withColumn("parsed", parsed)
        .withColumn("members", json_fields)
        .drop("parsed")
    )


def _cast_to_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (IntegralType, DecimalType)):
        return value.try_cast(f"decimal(38,{getattr(data_type, 'scale', 0)})").try_cast(
            data_type
        )
    if isinstance(data_type, ArrayType):
        return from_json(value, data_type, _STRICT_JSON_OPTIONS)
    return value.try_cast(data_type)
