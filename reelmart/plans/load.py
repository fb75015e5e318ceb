"""Load the warehouse's dimension and fact tables from the source."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.concurrency import run_concurrently
from reelmart.operators.loading import LoadCounts
from reelmart.settings import AS_OF, CALENDAR, RULES, DateRange, BusinessRules
from reelmart.sources.extracts import Source
from reelmart.sources.literals import literal_rows
from reelmart.warehouse.storage import Warehouse

log = logging.getLogger(__name__)

LOAD_INPUTS = (
    "rentals",
    "payments",
    "inventory",
    "films",
    "customers",
    "addresses",
    "stores",
    "staff",
)


def load_warehouse(
    source: Source,
    warehouse: Warehouse,
    as_of: date = AS_OF,
    calendar: DateRange = CALENDAR,
    refresh: bool = False,
    rules: BusinessRules = RULES,
) -> DataFrame:
    """Bring the warehouse up to date with the source and return the load counts per table.

    Handles initial loads, incremental loads and retries after a failure: each table adds only
    missing rows and commits atomically. ``versioned`` counts customers that got a new version. With
    ``refresh``, stored facts are also updated with late-arriving returns and payments, and updated
    facts are counted in ``versioned``.
    """
    run_concurrently(
        warehouse.spark, [table.create for table in warehouse.tables().values()]
    )
    load_counts = warehouse.load_dimensions(source, as_of, calendar, rules)
    load_facts = warehouse.refresh_facts if refresh else warehouse.load_facts
    load_counts["fact_rental"] = load_facts(source, as_of, rules)
    return report(warehouse.spark, load_counts)


def report(spark: SparkSession, load_counts: Mapping[str, LoadCounts]) -> DataFrame:
    """Log and return the load counts per table: ``table_name``, ``inserted``, ``versioned``."""
    rows = [(name, *counts) for name, counts in load_counts.items()]
    for row in rows:
        log.info("%s: %d inserted, %d versioned", *row)
    return literal_rows(
        spark, rows, "struct<table_name:string,inserted:bigint,versioned:bigint>"
    )
