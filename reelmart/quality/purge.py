"""Batch-delete rows from related tables while respecting foreign key constraints.

Deletes run in waves. Each wave deletes the requested rows that are unreferenced at its start, until
no more can be deleted. Rows with circular references, such as a store and its manager, are
therefore retained. Waves are planned using only ids, and each table is then rewritten once.
Rows are checked against bitmaps of the requested, referenced and deleted ids to avoid joins.

A row is identified by ``table_name`` and ``row_id``, the value of its table's first column.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from reelmart.concurrency import run_concurrently
from reelmart.operators.id_sets import Membership, build_bitmap
from reelmart.quality.rules import REFERENCES, SET_NULL, ForeignKey
from reelmart.sources.commits import VersionedOutput
from reelmart.sources.extracts import Source, land_extract
from reelmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    released_steps,
)

_ROW_KEY = ["table_name", "row_id"]
_TARGET_SCHEMA = "struct<column_name:string,parent:string,parent_id:bigint>"


def purge(
    tables: Mapping[str, DataFrame],
    requests: DataFrame,
    path: str,
    references: Sequence[ForeignKey] = REFERENCES,
) -> DataFrame:
    """Apply the deletes that foreign keys allow, publish the tables and return the outcomes.

    Returns ``table_name``, ``row_id``, ``outcome``, ``wave`` and ``blockers``. A requested row is
    either ``deleted`` in a wave or ``refused``, with ``blockers`` counting the remaining rows that
    reference it. Any other row whose foreign key to a deleted row is set to null is ``unlinked``.
    Rows and requests are deduplicated, and requests for nonexistent rows are ignored.

    The output also includes ``refusals``, which lists the references blocking each refused row. All
    output is published atomically, and the input tables are not modified.
    """
    spark = requests.sparkSession
    with released_steps(spark), VersionedOutput(spark, path).publish() as output_dir:
        requested = materialize(requests.select(*_ROW_KEY).distinct())
        if invalid := requested.where(~col("table_name").isin(*tables)).first():
            raise ValueError(
                f"cannot delete from {invalid.table_name}: there is no such table"
            )
        set_null_fks = [fk for fk in references if fk.on_delete == SET_NULL]
        restrict_fks = [fk for fk in references if fk not in set_null_fks]

        def mark_requested(table: str) -> DataFrame:
            df = _rows_with_targets(tables[table], table, restrict_fks)
            return _table_id_membership(requested, table, "row_id").mark(df, "asked")

        marked_dfs = run_concurrently(
            spark, [partial(mark_requested, table) for table in tables]
        )
        marked = materialize(reduce(DataFrame.union, marked_dfs).distinct())
        deleted, refused = _plan_delete_waves(
            marked.where("asked"), marked.where("NOT asked")
        )

        def rewrite(table: str) -> DataFrame:
            table_fks = [fk for fk in set_null_fks if fk.table == table]
            return _rewrite_table(tables[table], table, table_fks, deleted, output_dir)

        unlinked = run_concurrently(
            spark, [partial(rewrite, table) for table in tables]
        )
        blocking = _count_blocking_references(
            marked.where("NOT asked").unionByName(refused), refused
        )
        refusals = land_extract(blocking, output_dir, "refusals")
        blocked = refusals.groupBy(*_ROW_KEY).agg(
            F.sum("referring_rows").alias("blockers")
        )
        null_wave = lit(None).cast("int")
        zero_blockers = lit(0).cast("long").alias("blockers")
        outcomes = [
            deleted.select(
                *_ROW_KEY, lit("deleted").alias("outcome"), "wave", zero_blockers
            ),
            blocked.select(*_ROW_KEY, lit("refused"), null_wave, "blockers"),
            reduce(DataFrame.union, unlinked)
            .join(requested, _ROW_KEY, "left_anti")
            .select(*_ROW_KEY, lit("unlinked"), null_wave, zero_blockers),
        ]
        return land_extract(reduce(DataFrame.union, outcomes), output_dir, "outcomes")


def retention_requests(source: Source, returned_before: date) -> DataFrame:
    """Build delete requests that close the smaller stores and remove old and unused records.

    A store closes if its inventory count is below the mean. Requests cover those stores, their
    staff, customers and inventory, and the related rentals and payments, plus old rentals and
    inactive customers. All addresses, films and actors are requested; foreign keys protect those
    still in use.
    """
    copies = zeroifnull("count")
    store_stock = source.stores.join(
        source.inventory.groupBy("store_id").count(), "store_id", "left"
    )
    store_stock, store_count, total_copies = materialize_with_metrics(
        store_stock, F.count("*"), F.sum(copies)
    )
    closing_stores = _select_row_keys(
        store_stock.where(copies * store_count < lit(total_copies)), "stores"
    )
    dependents = materialize(
        _find_referencing_rows(
            source, ("staff", "customers", "inventory"), closing_stores
        )
    )
    requests = [
        closing_stores,
        dependents,
        _find_referencing_rows(source, ("rentals", "payments"), dependents),
        _select_row_keys(
            source.rentals.where(col("return_date") < returned_before), "rentals"
        ),
        _select_row_keys(source.customers.where("NOT active"), "customers"),
        *(
            _select_row_keys(source.table(table), table)
            for table in ("addresses", "films", "actors")
        ),
    ]
    return reduce(DataFrame.union, requests)


def _plan_delete_waves(
    requested: DataFrame, retained: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to delete, with their ``wave``, and the refused rows.

    Rows referenced by an unrequested row are excluded up front, so waves do not recheck them.
    """
    marked = materialize(_mark_referenced(requested, retained))
    blocked, pending = (
        marked.where(cond).drop("referred") for cond in _split_conditions("referred")
    )
    blocked_parent_keys = materialize(_parent_keys(blocked).distinct())
    deleted = []
    for wave in count(1):
        marked = _mark_referenced(pending, pending, blocked_parent_keys)
        marked, deletable_count = materialize_with_metrics(
            marked, count_if(~col("referred"))
        )
        pending, deletable = (
            marked.where(cond).drop("referred")
            for cond in _split_conditions("referred")
        )
        deleted.append(deletable.select(*_ROW_KEY, lit(wave).alias("wave")))
        if not deletable_count:
            return materialize(
                reduce(DataFrame.union, deleted).distinct()
            ), blocked.union(pending)


def _mark_referenced(
    df: DataFrame, children: DataFrame, *extra_keys: DataFrame
) -> DataFrame:
    parents = build_bitmap(
        reduce(DataFrame.union, extra_keys, _parent_keys(children)),
        "row_id",
        "table_name",
    )
    return Membership(parents, "row_id").mark(df, "referred")


def _rewrite_table(
    df: DataFrame,
    table: str,
    set_null_fks: Sequence[ForeignKey],
    deleted: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write a table's remaining rows and return the keys of those with a foreign key nullified."""
    key = df.columns[0]
    remaining = (
        _table_id_membership(deleted, table, key)
        .mark(df, "_gone")
        .where("NOT _gone")
        .drop("_gone")
    )
    remaining = remaining.distinct().withColumn("_unlinked", lit(False))
    for _, column, parent, _ in set_null_fks:
        marked = _table_id_membership(deleted, parent, column).mark(remaining, "_gone")
        is_orphan = col("_gone")
        updates = {
            column: when(~is_orphan, col(column)),
            "_unlinked": col("_unlinked") | is_orphan,
        }
        remaining = materialize(marked.withColumns(updates).drop("_gone"))
    land_extract(remaining.select(df.columns), output_dir, table)
    return _select_row_keys(remaining.where("_unlinked").select(key), table).distinct()


def _count_blocking_references(remaining: DataFrame, refused: DataFrame) -> DataFrame:
    """Count the remaining rows that reference each refused row, by child table and columns."""

    def matches_parent(target: Column) -> Column:
        return (target["parent"] == col("parent")) & (
            target["parent_id"] == col("parent_id")
        )

    parents = array_distinct(
        transform("targets", lambda x: x.dropFields("column_name"))
    )
    by_parent = remaining.select("table_name", "targets", inline(parents)).select(
        "parent",
        "parent_id",
        "table_name",
        F.filter("targets", matches_parent)["column_name"],
    )
    renamed = by_parent.toDF(*_ROW_KEY, "referring_table", "referring_columns")
    counts = renamed.groupBy(*renamed.columns).agg(F.count("*").alias("referring_rows"))
    return counts.join(refused, _ROW_KEY, "left_semi")


def _rows_with_targets(
    df: DataFrame, table: str, references: Sequence[ForeignKey]
) -> DataFrame:
    """Return each row's key and ``targets``, the parents that its non-null foreign keys reference."""
    table_fks = (fk for fk in references if fk.table == table)
    structs = (
        struct(lit(fk.column), lit(fk.parent), fk.column).cast(_TARGET_SCHEMA)
        for fk in table_fks
    )
    targets = array(*structs).cast(f"array<{_TARGET_SCHEMA}>")
    non_null_targets = F.filter(targets, lambda target: target["parent_id"].isNotNull())
    return _select_row_keys(df, table, non_null_targets.alias("targets"))


def _find_referencing_rows(
    source: Source, tables: Sequence[str], parents: DataFrame
) -> DataFrame:
    child_dfs = (
        _rows_with_targets(source.table(table), table, REFERENCES) for table in tables
    )
    edges = reduce(DataFrame.union, child_dfs).select(*_ROW_KEY, inline("targets"))
    parent_ids = build_bitmap(
        parents.toDF("parent", "parent_id"), "parent_id", "parent"
    )
    return (
        Membership(parent_ids, "parent_id")
        .mark(edges, "found")
        .where("found")
        .select(*_ROW_KEY)
    )


def _table_id_membership(row_keys: DataFrame, table: str, column: str) -> Membership:
    """Build a membership test of ``column`` against the ids for ``table`` in ``row_keys``."""
    return Membership(
        build_bitmap(row_keys.where(col("table_name") == table), "row_id"), column
    )


def _parent_keys(df: DataFrame) -> DataFrame:
    return df.select(inline("targets")).select("parent", "parent_id").toDF(*_ROW_KEY)


def _select_row_keys(df: DataFrame, table: str, *extra_cols: Column) -> DataFrame:
    row_id = df[0].cast("long").alias("row_id")
    return df.select(lit(table).alias("table_name"), row_id, *extra_cols)


def _split_conditions(flag: str) -> tuple[Column, Column]:
    return col(flag), ~col(flag)
