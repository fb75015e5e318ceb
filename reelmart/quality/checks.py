"""Count source constraint violations. Every rule produces a row, even with no violations."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    xxhash64,
)

from reelmart.concurrency import run_concurrently
from reelmart.operators.collation import collation_key
from reelmart.operators.joins import SALT, HotKeys
from reelmart.quality.rules import (
    FOREIGN_KEYS,
    LOOKUP_KEYS,
    UNIQUE_KEYS,
    domain_violation_conditions,
    id_column,
    required_columns,
)
from reelmart.sources.extracts import Source
from reelmart.sources.literals import literal_rows
from reelmart.sources.schemas import SOURCE_SCHEMAS, TEXT
from reelmart.sources.scratch import materialize


def build_finding(
    rows: DataFrame, table: str, rule: str, **counts: Column
) -> DataFrame:
    """Return one row for a rule, summing each of ``counts`` over ``rows`` (0 if empty)."""
    sums = (
        coalesce(F.sum(count), lit(0)).alias(name) for name, count in counts.items()
    )
    return rows.agg(lit(table).alias("table_name"), lit(rule).alias("rule"), *sums)


def find_broken_references(
    source: Source, table: str, *columns: Column | str
) -> DataFrame:
    """Return the given columns of orphaned rows, once per violated foreign key ``rule``.

    Only distinct foreign key values are checked against the parent tables. The missing keys,
    usually few, are materialised so that Spark knows their size and can join them without a
    shuffle. Hot keys are salted in case there are too many missing keys to broadcast.
    """
    parents = FOREIGN_KEYS[table]
    fk_map = create_map(*(part for column in parents for part in (lit(column), column)))
    references = source.table(table).select(
        *columns, explode(fk_map).alias("rule", "parent_id")
    )
    references = references.where(isnotnull("parent_id"))
    parent_keys = (
        source.table(parent).select(lit(column), id_column(parent), lit(True))
        for column, parent in parents.items()
    )
    referenced_keys = references.select("rule", "parent_id", lit(False).alias("found"))
    missing_keys = materialize(
        reduce(DataFrame.union, parent_keys, referenced_keys)
        .groupBy("rule", "parent_id")
        .agg(bool_or("found").alias("found"))
        .where(~col("found"))
    )
    hot_keys = HotKeys.of(references, "parent_id")
    salted = hot_keys.spread(references, struct(*references.columns))
    orphans = salted.join(
        hot_keys.repeat(missing_keys), ["rule", "parent_id", SALT], "left_semi"
    )
    return orphans.drop("parent_id", SALT)


def validate_unique_keys(
    source: Source,
    collation: str | None = None,
    unique_keys: Mapping[str, Sequence[Sequence[str]]] = UNIQUE_KEYS,
) -> DataFrame:
    """Count each key's duplicate rows as ``violations``, and those that differ as ``conflicts``.

    All string columns, key or not, are compared using ``collation`` if given, otherwise exactly.
    """
    findings = []
    for table, keys in unique_keys.items():
        rows = source.table(table)
        string_cols = [
            name for name, dtype in rows.dtypes if collation and dtype == "string"
        ]
        group_cols = dict.fromkeys(
            [*(column for key in keys for column in key), *string_cols]
        )
        collated = rows.withColumns(
            {name: collation_key(name, collation) for name in string_cols}
        )
        variants = collated.groupBy(
            *group_cols, _fingerprint(rows.drop(*string_cols))
        ).count()
        findings += [_key_finding(variants, table, key) for key in keys]
    return reduce(DataFrame.union, findings)


def validate_foreign_keys(source: Source) -> DataFrame:
    """Count distinct orphaned rows for each foreign key. Null foreign keys are valid."""
    rules = [
        (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
    ]
    tasks = [partial(_find_orphans, source, table) for table in FOREIGN_KEYS]
    orphans_by_table = run_concurrently(source.spark, tasks)
    orphans = reduce(DataFrame.union, orphans_by_table).distinct()
    all_rules = literal_rows(
        source.spark, rules, "struct<table_name:string,rule:string>"
    )
    return (
        orphans.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("table_name", "rule")
        .agg(F.count("fingerprint").alias("violations"))
    )


def validate_lookup_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count checked rows, orphaned rows and missing parents for each key in ``LOOKUP_KEYS``.

    ``tables`` come from the normalised database. Null foreign keys are excluded from ``checked``.
    """

    def check_key(table: str, column: str, parent: str) -> DataFrame:
        parent_keys = (
            tables[parent]
            .selectExpr(f"{parent}_id AS {column}", "true AS found")
            .distinct()
        )
        key_counts = tables[table].where(isnotnull(column)).groupBy(column).count()
        missing = isnull("found").cast("int")
        count = col("count")
        metrics = {
            "checked": count,
            "violations": missing * count,
            "missing_parents": missing,
        }
        return build_finding(
            key_counts.join(parent_keys, column, "left"), table, column, **metrics
        )

    rules = [
        (table, *key) for table, keys in LOOKUP_KEYS.items() for key in keys.items()
    ]
    return reduce(DataFrame.union, [check_key(*rule) for rule in rules])


def validate_required_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the distinct rows checked, nulls and blanks for each required column."""
    return reduce(
        DataFrame.union,
        [_count_missing_values(name, rows) for name, rows in tables.items()],
    )


def validate_domains(source: Source) -> DataFrame:
    """Count distinct rows violating allowed-value, range, length or required-value constraints."""
    conditions = {table: domain_violation_conditions(table) for table in SOURCE_SCHEMAS}
    findings = [
        _domain_findings(source, table, rules)
        for table, rules in conditions.items()
        if rules
    ]
    return reduce(DataFrame.union, findings)


def _key_finding(variants: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    per_key = variants.groupBy(*key).agg(
        F.sum("count").alias("rows"), F.count("*").alias("kinds")
    )
    duplicate_counts = {"violations": col("rows") - 1, "conflicts": col("kinds") - 1}
    return build_finding(per_key, table, ",".join(key), **duplicate_counts)


def _fingerprint(rows: DataFrame) -> Column:
    """Return a 64-bit row hash to shuffle in place of the full row.

    Hashes are only compared between rows with the same id, so the collision risk does not grow with
    table size. ``xxhash64`` skips nulls, so each column's null flag is hashed too.
    """
    return xxhash64(*rows.columns, *map(isnull, rows.columns)).alias("fingerprint")


def _find_orphans(source: Source, table: str) -> DataFrame:
    row_key = col(id_column(table)).alias("id"), _fingerprint(source.table(table))
    return find_broken_references(source, table, *row_key).withColumn(
        "table_name", lit(table)
    )


def _count_missing_values(table: str, rows: DataFrame) -> DataFrame:
    """Count nulls and blanks, shuffling only the id, fingerprint and flags to deduplicate rows."""
    required = required_columns(table)
    flags = {}
    for name in required:
        flags[f"null_{name}"] = isnull(name)
        is_text = rows.schema[name].dataType == TEXT
        flags[f"blank_{name}"] = trim(name) == "" if is_text else lit(False)
    flagged = rows.select(
        rows[0], _fingerprint(rows), *(flags[name].alias(name) for name in flags)
    )
    findings = (
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("rule"),
            F.count("*").alias("checked"),
            count_if(f"null_{name}").alias("violations"),
            count_if(f"blank_{name}").alias("blanks"),
        )
        for name in required
    )
    return (
        flagged.distinct()
        .agg(array(*findings).alias("findings"))
        .select(inline("findings"))
    )


def _domain_findings(
    source: Source, table: str, conditions: dict[str, Column]
) -> DataFrame:
    # Filter first so that deduplication shuffles only the few invalid rows.
    invalid = (
        source.table(table)
        .where(reduce(lambda a, b: a | b, conditions.values()))
        .distinct()
    )
    counts = (
        count_if(condition).alias(column) for column, condition in conditions.items()
    )
    wide = invalid.agg(lit(table).alias("table_name"), *counts)
    return wide.unpivot("table_name", list(conditions), "rule", "violations")
