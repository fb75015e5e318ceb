"""Data quality jobs that run on a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.load import load_warehouse
from reelmart.quality import audit, checks, ingest, purge, renumber
from reelmart.sources.extracts import read_extracts, read_verified_extracts
from reelmart.sources.scratch import resolve_output_path
from reelmart.sources.tables import store
from reelmart.warehouse.storage import open_warehouse


def source_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and write the extracts, quarantine invalid rows, and return row counts."""
    source = read_verified_extracts(spark, source_dir, ingest.INGESTED_TABLES)
    return ingest.ingest(source, resolve_output_path(spark, output_dir, "ingested"))


def check_unique_keys(
    spark: SparkSession, source_dir: str, collation: str | None = None
) -> DataFrame:
    """Count primary and unique key violations. Strings compare exactly without a ``collation``."""
    return checks.validate_unique_keys(read_extracts(spark, source_dir), collation)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key."""
    return checks.validate_foreign_keys(read_extracts(spark, source_dir))


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of allowed-value, range, length and required-value constraints."""
    return checks.validate_domains(read_extracts(spark, source_dir))


def check_required_fields(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count nulls and blanks in the required columns of the extracts and the warehouse.

    If ``warehouse_dir`` is omitted, the extracts are first loaded into a new warehouse.
    """
    source = read_extracts(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    if not warehouse_dir:
        load_warehouse(source, warehouse)
    extracts = {table: source.table(table) for table in ingest.INGESTED_TABLES}
    return checks.validate_required_fields(extracts | warehouse.star()._asdict())


def revenue_reconciliation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile monthly payments with warehouse revenue, and write the excluded payments."""
    by_month, excluded_payments = audit.reconcile_payments(
        read_extracts(spark, source_dir)
    )
    store(
        excluded_payments, resolve_output_path(spark, output_dir, "payments_left_out")
    )
    return by_month


def source_purge(
    spark: SparkSession,
    source_dir: str,
    returned_before: date = date(2005, 1, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Write tables without closing stores, old rentals and unused rows, as foreign keys allow."""
    source = read_extracts(spark, source_dir)
    tables = {table: source.table(table) for table in ingest.INGESTED_TABLES}
    requests = purge.retention_requests(source, returned_before)
    return purge.purge(
        tables, requests, resolve_output_path(spark, output_dir, "purged")
    )


def source_renumber(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tables with stores renumbered by location, and their child rows by store."""
    source = read_extracts(spark, source_dir)
    tables = {table: source.table(table) for table in ingest.INGESTED_TABLES}
    requests = renumber.store_order_requests(source)
    return renumber.renumber(
        tables, requests, resolve_output_path(spark, output_dir, "renumbered")
    )
