"""Strategies for loading a batch into a table: append, SCD type 2 merge and upsert.

New rows get consecutive surrogate keys above the current maximum, and existing keys never change.
Each load makes one commit, or none if the batch contains no changes.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from reelmart.operators.joins import force_reshuffle, join_summary
from reelmart.operators.ordering import number_rows
from reelmart.sources.scratch import checkpoint
from reelmart.sources.tables import Table


class LoadCounts(NamedTuple):
    """Counts of the rows a load inserted and the existing rows it versioned or updated."""

    inserted: int = 0
    changed: int = 0


def filter_new_rows(df: DataFrame, table: Table, natural_key: str) -> DataFrame:
    """Return the rows whose natural key is not yet in the table."""
    if not table.state().parts:
        return df
    existing_keys = table.read().select(natural_key).distinct()
    return force_reshuffle(
        join_summary(df, existing_keys, [natural_key], "left_anti"), [natural_key]
    )


def append_with_surrogate_keys(
    table: Table, df: DataFrame, order_by: Sequence[str]
) -> LoadCounts:
    """Append rows, assigning surrogate keys in ``order_by`` order."""
    keyed_df, num_rows = _assign_surrogate_keys(table, df, order_by)
    return LoadCounts(table.append(keyed_df) if num_rows else 0)


def merge_scd2(
    table: Table,
    snapshot_df: DataFrame,
    natural_key: str,
    tracked_cols: Sequence[str],
    as_of: date,
) -> LoadCounts:
    """Merge a snapshot into a type 2 slowly changing dimension.

    A new key inserts a version effective from ``as_of``. So does a change to ``tracked_cols``,
    which also expires the current version on the previous day. Changes to other columns and keys
    missing from the snapshot are ignored.
    """
    current_df = table.read().where("is_current")
    staged_df = (
        with_change_kind(snapshot_df, current_df, natural_key, tracked_cols)
        .where(col("change_kind") != "unchanged")
        .withColumns({"is_current": lit(True), "date_from": lit(as_of)})
        .withColumn("date_to", lit(None).cast("date"))
    )
    new_versions_df, num_new_versions = _assign_surrogate_keys(
        table, staged_df, [natural_key]
    )
    if not num_new_versions:
        return LoadCounts()
    updates_df = new_versions_df.where(col("change_kind") == "updated")
    num_updates = updates_df.count()
    if not num_updates:
        return LoadCounts(table.append(new_versions_df))
    expired_df = current_df.join(updates_df, natural_key, "left_semi").withColumns(
        {"is_current": lit(False), "date_to": lit(as_of - timedelta(days=1))}
    )
    table.merge(
        expired_df.unionByName(new_versions_df.select(expired_df.columns)), on=table.key
    )
    return LoadCounts(num_new_versions - num_updates, num_updates)


def upsert(
    table: Table,
    df: DataFrame,
    natural_key: str,
    update_cols: Sequence[str],
    order_by: Sequence[str],
) -> LoadCounts:
    """Insert new rows, and overwrite ``update_cols`` on existing rows where the values differ."""
    target_df = table.read()
    change_kind = col("change_kind")
    classified_df = with_change_kind(df, target_df, natural_key, update_cols)
    changes_df = checkpoint(classified_df.where(change_kind != "unchanged"))
    new_values_df = changes_df.where(change_kind == "updated").select(
        natural_key, *update_cols
    )
    updates_df = checkpoint(
        target_df.drop(*update_cols).join(new_values_df, natural_key)
    )
    inserts_df, num_inserts = _assign_surrogate_keys(
        table, changes_df.where(change_kind == "inserted"), order_by
    )
    counts = LoadCounts(num_inserts, updates_df.count())
    with table.log.held():
        if counts.changed:
            table.merge(updates_df, on=table.key)
        if counts.inserted:
            table.append(inserts_df)
    return counts


def with_change_kind(
    source_df: DataFrame, target_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Mark source rows as inserted, updated or unchanged by null-safe comparison to the target."""
    existing_df = target_df.select(key, struct(*compare_cols).alias("stored"))
    change_kind = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == struct(*compare_cols), "unchanged")
        .otherwise("updated")
    )
    return source_df.join(existing_df, key, "left").select(
        *source_df.columns, change_kind.alias("change_kind")
    )


def _assign_surrogate_keys(
    table: Table, df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    return number_rows(df, order_by, table.key, table.state().highest_key + 1)
