"""Propagate film id changes to child tables, emulating ON UPDATE CASCADE and ON DELETE RESTRICT.

All rows that take an id at the same time have the same outcome, so outcomes are computed per
arrival event rather than per row. Each arrival points to the next renumbering away from its id,
which is an arrival at another id. Pointer doubling resolves a chain of any length in a logarithmic
number of joins.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from reelmart.operators.joins import HotKeys, join_summary
from reelmart.operators.ordering import with_preceding_sums
from reelmart.sources.scratch import materialize, materialize_with_metrics

# Event types for an id. Rows reference it from the start, or arrive and depart by renumbering.
_START = "start"
_ARRIVAL = "arrival"
_DEPARTURE = "departure"
_DELETE = "delete"
# Identifies the interval between two consecutive departures from an id.
_ID_INTERVAL_KEY = ("film_id", "departures")


def cascade_changes(
    changes: DataFrame, child_tables: Mapping[str, DataFrame]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply the changes in ``seq`` order to child tables with a ``film_id`` foreign key.

    Returns the updated tables and the deletes rejected because a row referenced the id at the time.
    Each row also gets its ``original_film_id``, the number of ``renumberings`` applied to it, and
    the number of ``refused_deletes`` of an id while the row referenced that id.
    """
    events, transitions = _resolve_events_and_outcomes(changes, child_tables)
    outcomes = transitions.where(isnull("seq")).select(
        "film_id", "last_id", "moves", "refusals"
    )

    def remap_ids(df: DataFrame) -> DataFrame:
        joined = HotKeys.of(df, "film_id").join(df, outcomes, df.columns[0], "left")
        audit_columns = {
            "original_film_id": col("film_id"),
            "renumberings": zeroifnull("moves"),
            "refused_deletes": zeroifnull("refusals"),
        }
        remapped = joined.withColumns(
            {**audit_columns, "film_id": coalesce("last_id", "film_id")}
        )
        return remapped.select(*df.columns, *audit_columns)

    return {
        name: remap_ids(df) for name, df in child_tables.items()
    }, _find_rejected_deletes(events, transitions)


def refused_deletes(
    changes: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``seq`` and ``film_id`` of the deletes that ``cascade_changes`` rejects."""
    return _find_rejected_deletes(*_resolve_events_and_outcomes(changes, child_tables))


def _resolve_events_and_outcomes(
    changes: DataFrame, child_tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    referenced_ids = reduce(
        DataFrame.union, (df.select("film_id") for df in child_tables.values())
    )
    events = materialize(_build_timelines(changes, referenced_ids.distinct()))
    return events, _resolve_transition_chains(_build_initial_transitions(events))


def _find_rejected_deletes(events: DataFrame, transitions: DataFrame) -> DataFrame:
    referenced_intervals = (
        transitions.where("occupied")
        .groupBy(*_ID_INTERVAL_KEY)
        .agg(F.min("deletes").alias("unopposed"))
    )
    deletes = join_summary(
        events.where(col("event") == _DELETE), referenced_intervals, _ID_INTERVAL_KEY
    )
    return deletes.where(col("deletes") >= col("unopposed")).select("seq", "film_id")


def _build_timelines(changes: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Return each id's events with running counts of preceding ``departures`` and ``deletes``."""
    deduplicated = changes.select("seq", "op", "film_id", "old_film_id").distinct()
    renumberings = deduplicated.where(
        "op IN ('insert', 'update') AND old_film_id != film_id"
    )
    event_dfs = [
        referenced_ids.select(
            "film_id", lit(None).cast("long").alias("seq"), lit(_START).alias("event")
        ),
        renumberings.select("film_id", "seq", lit(_ARRIVAL)),
        renumberings.select("old_film_id", "seq", lit(_DEPARTURE)),
        deduplicated.where("op = 'delete'").select("film_id", "seq", lit(_DELETE)),
    ]
    return with_preceding_sums(
        reduce(DataFrame.union, event_dfs),
        ["film_id"],
        ["seq"],
        departures=(col("event") == _DEPARTURE).cast("int"),
        deletes=(col("event") == _DELETE).cast("int"),
    )


def _build_initial_transitions(events: DataFrame) -> DataFrame:
    """Build a single-hop transition from each start or arrival to its ``next`` departure, if any."""
    event = col("event")
    intervals = events.groupBy(*_ID_INTERVAL_KEY).agg(
        F.max(when(event == _DEPARTURE, col("seq"))).alias("next"),
        F.max(col("deletes") + (event == _DELETE).cast("int")).alias("deletes_by_end"),
    )
    return join_summary(
        events.where(event.isin(_START, _ARRIVAL)), intervals, _ID_INTERVAL_KEY
    ).select(
        *_ID_INTERVAL_KEY,
        "seq",
        "deletes",
        "next",
        col("film_id").alias("last_id"),
        isnotnull("next").cast("long").alias("moves"),
        (col("deletes_by_end") - col("deletes")).alias("refusals"),
        (event == _START).alias("occupied"),
    )


def _resolve_transition_chains(transitions: DataFrame) -> DataFrame:
    """Extend each transition to the end of its chain, and flag arrivals reached by a child row."""
    transitions, unresolved_count = materialize_with_metrics(transitions, count("next"))
    while unresolved_count:
        successor = col("ahead")
        unresolved = transitions.where(isnotnull("next"))
        successors = transitions.select(
            col("seq").alias("next"), struct("*").alias("ahead")
        )
        doubled = unresolved.join(successors, "next").withColumns(
            {
                "next": successor["next"],
                "last_id": successor["last_id"],
                "moves": col("moves") + successor["moves"],
                "refusals": col("refusals") + successor["refusals"],
            }
        )
        extended = doubled.drop("ahead").unionByName(transitions.where(isnull("next")))
        reached = unresolved.where("occupied").groupBy(col("next").alias("seq")).count()
        arrivals = extended.where(isnotnull("seq")).join(reached, "seq", "left")
        flagged = arrivals.withColumn("occupied", col("occupied") | isnotnull("count"))
        transitions, unresolved_count = materialize_with_metrics(
            flagged.drop("count").unionByName(extended.where(isnull("seq"))),
            count("next"),
        )
    return transitions
