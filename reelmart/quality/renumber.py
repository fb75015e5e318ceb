"""Batch-update row ids and cascade the changes to every referencing foreign key.

A batch is applied simultaneously, so ids may be swapped or rotated in a cycle. An id in use can be
reassigned only if its current row is also renumbered, so one rejection blocks the whole dependency
chain. Chains are found as connected components, in a number of passes logarithmic in their length.

A row is identified by ``table_name`` and ``row_id``, the value of its table's first column.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from reelmart.concurrency import run_concurrently
from reelmart.operators.graphs import components
from reelmart.operators.joins import HotKeys, join_summary, with_group_totals
from reelmart.operators.ordering import row_number_within
from reelmart.quality.rules import REFERENCES, ForeignKey
from reelmart.sources.commits import VersionedOutput
from reelmart.sources.extracts import Source, land_extract
from reelmart.sources.schemas import ID, TEXT, columns
from reelmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    released_steps,
)

_ROW_KEY = ["table_name", "row_id"]
_TARGET_KEY = ["table_name", "new_id"]
_REQUEST_SCHEMA = columns(table_name=TEXT, row_id=ID, new_id=ID)


def renumber(
    tables: Mapping[str, DataFrame],
    requests: DataFrame,
    path: str,
    references: Sequence[ForeignKey] = REFERENCES,
) -> DataFrame:
    """Apply each valid ``new_id`` request, publish the tables and return the outcomes.

    Returns each distinct request with its ``outcome`` and ``carried``, the number of foreign key
    values updated. The outcome is ``renumbered``, or the first rejection reason that applies:

    - unknown: the row does not exist;
    - ambiguous: multiple new ids are requested for the row;
    - contested: multiple rows request the same new id;
    - taken: the new id belongs to a row with no renumber request;
    - orphans: no row has the new id, but the row would inherit dangling references to it;
    - held: the new id belongs to a row whose own request was rejected.

    Requests that contain a null or leave the id unchanged are ignored. Rows are deduplicated. All
    tables are published atomically, and the input tables are not modified.
    """
    spark = requests.sparkSession
    references = [fk for fk in references if fk.table in tables]
    with released_steps(spark), VersionedOutput(spark, path).publish() as output_dir:
        typed = requests.select(_REQUEST_SCHEMA.names).to(_REQUEST_SCHEMA)
        requested = materialize(typed.dropna().where("row_id != new_id").distinct())
        target_tables = _requested_tables(requested, tables, references)
        validated = _validate_requests(
            requested, _id_usage(tables, target_tables, references)
        )
        outcomes = land_extract(validated, output_dir, "outcomes")
        accepted = outcomes.where("outcome = 'renumbered'")

        def rewrite(table: str) -> None:
            input_df = tables[table]
            parents = {fk.column: fk.parent for fk in references if fk.table == table}
            df = input_df.distinct()
            for column, parent in ({input_df.columns[0]: table} | parents).items():
                if parent in target_tables:
                    id_map = accepted.where(col("table_name") == parent).select(
                        "row_id", "new_id"
                    )
                    df = _remap_ids(df, HotKeys.of(input_df, column), id_map)
            land_extract(df.to(input_df.schema), output_dir, table)

        run_concurrently(spark, [partial(rewrite, table) for table in tables])
    return outcomes


def store_order_requests(source: Source) -> DataFrame:
    """Build requests that permute each table's ids so that a store or region maps to an id range.

    Stores are ordered by country and city; staff, customers and inventory by their current store
    id. Ties are broken by the existing row id.
    """
    store_locations = source.stores.join(source.addresses, "address_id", "left")
    sort_specs = {
        "stores": (store_locations, struct("country", "city", lit(0).cast("long")))
    }
    for table in ("staff", "customers", "inventory"):
        sort_specs[table] = source.table(table), struct(lit(""), lit(""), "store_id")
    table_dfs = (
        df.select(lit(table), source.table(table).columns[0], sort_key).toDF(
            *_ROW_KEY, "order"
        )
        for table, (df, sort_key) in sort_specs.items()
    )
    df = materialize(reduce(DataFrame.union, table_dfs))
    ranked_rows = row_number_within(df, ["table_name"], ["order", "row_id"], "position")
    ranked_ids = row_number_within(
        df.select(*_ROW_KEY).toDF(*_TARGET_KEY), ["table_name"], ["new_id"], "position"
    )
    return ranked_rows.join(ranked_ids, ["table_name", "position"]).select(
        *_ROW_KEY, "new_id"
    )


def _requested_tables(
    requests: DataFrame,
    tables: Mapping[str, DataFrame],
    references: Sequence[ForeignKey],
) -> set[str]:
    """Return requested table names. Reject unknown tables and those keyed by a foreign key."""
    names = {
        name
        for (name,) in requests.select("table_name").distinct().take(len(tables) + 1)
    }
    junction_tables = {
        fk.table for fk in references if fk.column == tables[fk.table].columns[0]
    }
    if invalid := names - (tables.keys() - junction_tables):
        raise ValueError(
            f"cannot renumber {min(invalid)}: no such table has ids of its own"
        )
    return names


def _id_usage(
    tables: Mapping[str, DataFrame],
    target_tables: set[str],
    references: Sequence[ForeignKey],
) -> DataFrame:
    """Return each id used for ``target_tables``, whether its row exists, and its reference count."""

    def select_ids(
        parent: str, df: DataFrame, column: str, is_primary_key: bool
    ) -> DataFrame:
        ids = df.select(lit(parent), col(column).cast("long"), lit(is_primary_key))
        return ids.toDF(*_ROW_KEY, "holds").where(lit(parent in target_tables))

    id_dfs = [
        select_ids(table, df, df.columns[0], True) for table, df in tables.items()
    ]
    id_dfs += [
        select_ids(fk.parent, tables[fk.table].distinct(), fk.column, False)
        for fk in references
    ]
    aggregates = bool_or("holds").alias("holds"), count_if(~col("holds")).alias(
        "referring"
    )
    return materialize(
        reduce(DataFrame.union, id_dfs).groupBy(*_ROW_KEY).agg(*aggregates)
    )


def _validate_requests(requests: DataFrame, id_usage: DataFrame) -> DataFrame:
    request_counts = requests.groupBy(*_ROW_KEY).agg(count("*").alias("wishes"))
    ids = materialize(id_usage.join(request_counts, _ROW_KEY, "left"))
    targets = ids.select(*_ROW_KEY, struct("holds", "wishes")).toDF(
        *_TARGET_KEY, "target"
    )
    row_exists = col("holds").eqNullSafe(True)
    enriched = with_group_totals(
        join_summary(requests, ids, _ROW_KEY, "left"),
        _TARGET_KEY,
        count_if(row_exists).alias("claims"),
    )
    reason = (
        when(~row_exists, "unknown")
        .when(col("wishes") > 1, "ambiguous")
        .when(col("claims") > 1, "contested")
        .when(col("target.holds") & isnull("target.wishes"), "taken")
        .when(~col("target.holds"), "orphans")
    )
    validated = join_summary(enriched, targets, _TARGET_KEY, "left").withColumn(
        "reason", reason
    )
    keeps_id = row_exists & isnotnull("reason")
    validated, unchanged_count = materialize_with_metrics(validated, count_if(keeps_id))
    if unchanged_count:
        candidates = _mark_blocked_moves(
            validated.where(isnull("reason")), validated.where(keeps_id)
        )
        validated = validated.where(isnotnull("reason")).unionByName(candidates)
    outcome = coalesce("reason", lit("renumbered")).alias("outcome")
    cascade_count = nvl2("reason", lit(0), "referring").alias("carried")
    return validated.select(*_ROW_KEY, "new_id", outcome, cascade_count)


def _mark_blocked_moves(candidates: DataFrame, rejected: DataFrame) -> DataFrame:
    """Set ``reason`` on requests whose dependency chain ends at a rejected request.

    No two candidates share a row or a new id, so they form only simple paths and cycles.
    """

    def build_node(id_column: str) -> Column:
        return struct("table_name", col(id_column).alias("id"))

    def with_chain_id(df: DataFrame) -> DataFrame:
        joined = df.withColumn("node", build_node("row_id")).join(roots, "node", "left")
        return joined.withColumn("chain", coalesce("root", "node"))

    endpoints = explode(array(build_node("row_id"), build_node("new_id"))).alias("node")
    roots = components(
        candidates.select(endpoints, build_node("row_id").alias("group"))
    )
    blocked = (
        with_chain_id(rejected).select("chain", lit("held").alias("reason")).distinct()
    )
    marked = join_summary(
        with_chain_id(candidates).drop("reason"), blocked, ["chain"], "left"
    )
    return marked.select(candidates.columns)


def _remap_ids(df: DataFrame, hot_keys: HotKeys, id_map: DataFrame) -> DataFrame:
    joined = hot_keys.join(
        df, id_map.toDF(hot_keys.column, "_new_id"), struct(*df.columns), "left"
    )
    return joined.withColumn(
        hot_keys.column, coalesce("_new_id", hot_keys.column)
    ).select(df.columns)
