"""Change data capture (CDC): diff two successive full extracts into inserts, updates and deletes.

Update timestamps are unreliable for this: they do not capture deletes, and not every writer sets
them. Instead, each extract is stored with a hash tree, with each file sorted by id, and only rows
in id ranges whose hashes differ are compared. The first column of each table is its primary key.
"""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    first,
    format_string,
    inline,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)

from reelmart.concurrency import run_concurrently
from reelmart.operators import hash_tree
from reelmart.operators.id_sets import Membership, build_bitmap
from reelmart.operators.membership import split_by_duplicate_keys
from reelmart.sources import files
from reelmart.sources.commits import VersionedOutput
from reelmart.sources.extracts import extract_path, land_extract
from reelmart.sources.literals import literal_rows
from reelmart.sources.scratch import released_steps

log = logging.getLogger(__name__)

_RANGE_COUNTS_SCHEMA = (
    "struct<table_name:string,equal_ranges:bigint,differing_ranges:bigint>"
)


def write_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> None:
    """Deduplicate the tables and publish them as a snapshot, each with its hash tree.

    Fails on a null id or on different rows that share an id. The tables are scanned more than
    once so that only rows with duplicate ids need to be shuffled.
    """

    def write_table(table: str) -> None:
        df, key = tables[table], tables[table].columns[0]
        duplicates_df, unique_df = split_by_duplicate_keys(df, key)
        grouped = duplicates_df.distinct().groupBy(key)
        deduped_df = grouped.agg(
            first(struct("*")).alias("row"), count(key).alias("versions")
        )
        error_message = format_string(
            f"{key} %s does not identify one row of {table}", key
        )
        row = when(col("versions") == 1, col("row")).otherwise(
            raise_error(error_message)
        )
        sorted_df = unique_df.union(
            deduped_df.select(inline(array(row)))
        ).sortWithinPartitions(key)
        tree = hash_tree.summarise(land_extract(sorted_df, snapshot_dir, table))
        land_extract(tree.orderBy("width", "first_id"), f"{snapshot_dir}/trees", table)

    with released_steps(spark), VersionedOutput(spark, path).publish() as snapshot_dir:
        run_concurrently(spark, [partial(write_table, table) for table in tables])


def capture_changes(
    spark: SparkSession, old_path: str, new_path: str, feed_path: str
) -> DataFrame:
    """Diff two snapshots and publish a change feed for each table.

    A feed has ``row_id``, ``change_kind`` (insert, update or delete), the sorted
    ``changed_columns`` of an update, and the full ``old`` and ``new`` rows. Comparisons are exact
    and null-safe. Raises ``ValueError`` if the snapshots have different tables or schemas.

    Returns the number of equal and differing id ranges per table.
    """
    folders = [VersionedOutput(spark, path).current() for path in (old_path, new_path)]
    old_tables, new_tables = (_list_tables(spark, folder) for folder in folders)
    if old_tables != new_tables:
        raise ValueError(
            f"the snapshots hold different tables: {old_tables} and {new_tables}"
        )

    def write_table_feed(table: str) -> tuple[str, int, int]:
        old_df, new_df = (
            spark.read.parquet(extract_path(folder, table)) for folder in folders
        )
        if old_df.dtypes != new_df.dtypes:
            raise ValueError(
                f"the columns of {table} have changed: {old_df.dtypes} to {new_df.dtypes}"
            )
        trees = [
            spark.read.parquet(extract_path(f"{folder}/trees", table))
            for folder in folders
        ]
        leaves, differing_count, old_differing_count = hash_tree.find_differing_leaves(
            *trees
        )
        land_extract(
            _build_change_feed(
                *hash_tree.filter_by_nodes(leaves, [old_df, new_df], old_df.columns[0])
            ),
            feed_dir,
            table,
        )
        return (
            table,
            hash_tree.leaf_count(trees[0]) - old_differing_count,
            differing_count,
        )

    with released_steps(spark), VersionedOutput(spark, feed_path).publish() as feed_dir:
        range_counts = run_concurrently(
            spark, [partial(write_table_feed, table) for table in new_tables]
        )
    for row in range_counts:
        log.info("%s: %d id ranges were equal, and %d were compared row by row", *row)
    return literal_rows(spark, range_counts, _RANGE_COUNTS_SCHEMA)


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the change feed between two versions of a table by comparing every row."""
    old_row, new_row = col("old"), col("new")
    join_sides = (
        df.select(df[0].alias("row_id"), struct("*").alias(name))
        for df, name in ((old_df, "old"), (new_df, "new"))
    )
    kind = (
        when(old_row.isNull(), "insert")
        .when(new_row.isNull(), "delete")
        .otherwise("update")
    )
    column_names = sorted(old_df.columns)
    column_diffs = (
        when(~old_row[name].eqNullSafe(new_row[name]), name) for name in column_names
    )
    changed_columns = when(
        kind == "update", array_compact(array(*column_diffs))
    ).otherwise(array())
    return (
        DataFrame.join(*join_sides, "row_id", "full")
        .where(~old_row.eqNullSafe(new_row))
        .select(
            "row_id",
            kind.alias("change_kind"),
            changed_columns.alias("changed_columns"),
            "old",
            "new",
        )
    )


def read_feeds(spark: SparkSession, feed_path: str) -> dict[str, DataFrame]:
    """Read the latest published change feed for each table."""
    folder = VersionedOutput(spark, feed_path).current()
    tables = _list_tables(spark, folder)
    return {table: spark.read.parquet(extract_path(folder, table)) for table in tables}


def summarise_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all change feeds, adding ``table_name`` and dropping ``old`` and ``new``."""
    labelled_feeds = (
        feed.select(lit(table).alias("table_name"), "*")
        for table, feed in feeds.items()
    )
    return reduce(DataFrame.union, (feed.drop("old", "new") for feed in labelled_feeds))


def apply_feed(df: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a change feed's inserts, updates and deletes to ``df``."""
    unchanged_df = df.join(feed, df[0] == feed["row_id"], "left_anti")
    return unchanged_df.unionByName(feed.where(isnotnull("new")).select("new.*"))


def _build_change_feed(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the same feed as ``diff_rows`` without shuffling inserted rows."""
    key = old_df.columns[0]
    flagged_df = Membership(build_bitmap(old_df, key), key).mark(new_df, "_known")
    existing_df, inserted_df = (
        flagged_df.where(condition).drop("_known")
        for condition in ("_known", "NOT _known")
    )
    return diff_rows(old_df, existing_df).union(diff_rows(old_df.limit(0), inserted_df))


def _list_tables(spark: SparkSession, folder: str) -> list[str]:
    names = files.list_names(spark, folder)
    return [
        name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
    ]
