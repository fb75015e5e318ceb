"""Command-line interface. Every command exits with status 1 on failure."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalogue.text_index import TextIndex
from reelmart.plans import capture, publish, transfer, views
from reelmart.plans.deliveries import DeliveryLoader
from reelmart.plans.follow import apply_change_feeds
from reelmart.plans.load import LOAD_INPUTS, load_warehouse, report
from reelmart.plans.refresh import MaterialisedReports
from reelmart.plans.rollups import Rollups
from reelmart.quality import audit, ingest, purge, renumber
from reelmart.registry import all_queries
from reelmart.reports.settlement import BucketedTables
from reelmart.session import build_session
from reelmart.settings import (
    AS_OF,
    CALENDAR,
    REPORT_YEAR,
    RULES,
    DateRange,
    BusinessRules,
)
from reelmart.sources.commits import VersionedOutput
from reelmart.sources.database import Database
from reelmart.sources.extracts import read_extracts, read_verified_extracts
from reelmart.sources.schema_script import RESTORED_AT
from reelmart.streaming import film_text, ledger, payments, segments, stock, unpaid
from reelmart.streaming.jobs import read_inbox
from reelmart.warehouse import adoption, corrections
from reelmart.warehouse.drill_through import LOOKUP_COLUMNS, FactIndex
from reelmart.warehouse.star import StarSchema
from reelmart.warehouse.storage import Warehouse

log = logging.getLogger(__name__)

STREAMS = ("facts", "revenue", "segments", "stock", "unpaid", "ledger", "film-text")

# String parsers for query parameters, keyed by type annotation.
_PARSERS_BY_TYPE: dict[object, Callable[[str], object]] = {
    int: int,
    int | None: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    Sequence[date]: lambda text: list(map(date.fromisoformat, text.split(","))),
    DateRange: lambda text: DateRange(*map(date.fromisoformat, text.split(","))),
    BusinessRules: lambda text: BusinessRules(
        Decimal(text.split(",")[0]), *map(int, text.split(",")[1:])
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    try:
        result = options.run(build_session(), options)
        if result is not None and options.output:
            result.write.save(options.output, format=options.format, header=True)
        elif result is not None:
            result.show(options.rows, truncate=False)
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def _import_database(spark: SparkSession, options: Namespace) -> None:
    """Import the operational database at REELMART_SOURCE_URL into a new extracts directory."""
    database = Database.from_environment(
        spark, "REELMART_SOURCE", connections=options.connections
    )
    transfer.import_database(database, options.extracts)


def _import_dump(spark: SparkSession, options: Namespace) -> None:
    """Import a SQL dump of the operational database into a new extracts directory."""
    transfer.import_dump(
        spark, options.dump, options.extracts, options.multiline, options.skip
    )


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Restore the tables defined by SQL schema and data scripts as extracts."""
    transfer.restore_scripts(
        spark, options.schema, options.dump, options.extracts, options.at
    )


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Deduplicate and store the extracts, quarantining rows that violate a constraint."""
    source = read_verified_extracts(spark, options.extracts, ingest.INGESTED_TABLES)
    return ingest.ingest(source, options.ingested)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load extracts into a warehouse. Rerun the same command to recover from a failure."""
    if options.ingested:
        source = ingest.read_accepted(spark, options.extracts)
    else:
        source = read_verified_extracts(spark, options.extracts, LOAD_INPUTS)
    warehouse = Warehouse(spark, options.warehouse)
    return load_warehouse(
        source,
        warehouse,
        options.as_of,
        options.calendar,
        options.refresh,
        options.rules,
    )


def _deliver(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a numbered delivery of new rows and retry the backlog. The load is idempotent."""
    delivery = read_verified_extracts(spark, options.extracts, LOAD_INPUTS)
    loader = DeliveryLoader(Warehouse(spark, options.warehouse))
    return loader.load(
        options.number, delivery, options.as_of, options.calendar, options.rules
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally refresh the materialised reports and rollups."""
    warehouse = _open_warehouse(spark, options.warehouse)
    reports = MaterialisedReports(warehouse)
    reports.refresh(options.rebuild)
    Rollups(warehouse).refresh(options.rebuild)
    return reports.read()


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Snapshot the load's input tables, with hashes for change data capture."""
    source = read_verified_extracts(spark, options.extracts, LOAD_INPUTS)
    tables = {table: source.table(table) for table in LOAD_INPUTS}
    capture.write_snapshot(spark, tables, options.snapshot)


def _capture(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write a change feed of the inserts, updates and deletes between two snapshots."""
    return capture.capture_changes(spark, options.old, options.new, options.feed)


def _follow(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply the change feed ending at a snapshot to a warehouse, including updates and deletes."""
    source = read_extracts(spark, VersionedOutput(spark, options.snapshot).current())
    feeds = capture.read_feeds(spark, options.feed)
    warehouse = _open_warehouse(spark, options.warehouse)
    return apply_change_feeds(
        source, feeds, warehouse, options.as_of, options.calendar, options.rules
    )


def _purge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy the extracts, excluding rows listed in a Parquet table of (table_name, row_id)."""
    tables = _read_source_tables(spark, options.extracts)
    return purge.purge(tables, spark.read.parquet(options.requests), options.purged)


def _renumber(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy the extracts, remapping ids using a Parquet table of (table_name, row_id, new_id)."""
    tables = _read_source_tables(spark, options.extracts)
    return renumber.renumber(
        tables, spark.read.parquet(options.requests), options.renumbered
    )


def _index(spark: SparkSession, options: Namespace) -> None:
    """Build the catalogue's text index if missing, then apply film changes from the extracts."""
    source = read_extracts(spark, options.extracts)
    index = TextIndex(spark, options.index)
    if not index.exists():
        index.build(source.films)
    log.info("%d film ids changed", index.update(source.film_changes))


def _search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Search a text index for words and phrases."""
    return TextIndex(spark, options.index).search(options.phrases)


def _rank(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank indexed films by keyword relevance. A trailing * matches by prefix."""
    index = TextIndex(spark, options.index)
    ranked = index.rank(options.keywords, options.require, options.exclude)
    return ranked.orderBy(ranked.score.desc(), "film_id")


def _arrange(spark: SparkSession, options: Namespace) -> None:
    """Index a warehouse's new and updated facts for lookups by customer, film and store."""
    rows_written = FactIndex(spark, options.arranged).catch_up(
        _open_warehouse(spark, options.warehouse)
    )
    log.info("%d rows arranged", rows_written)


def _find(spark: SparkSession, options: Namespace) -> DataFrame:
    """Look up the indexed facts for a customer, film or store."""
    return FactIndex(spark, options.arranged).find(options.name, options.id).facts


def _settle(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report which rentals are paid in full. With --extracts, rewrite the bucketed tables first."""
    tables = BucketedTables(spark, options.matched)
    if options.extracts:
        tables.store(read_extracts(spark, options.extracts))
    return tables.settlement(options.rules)


def _adopt(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import another warehouse's tables from JSON Lines, preserving their keys."""
    return report(
        spark, adoption.adopt(Warehouse(spark, options.warehouse), options.records)
    )


def _restate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Restate a warehouse using a new daily fee and new loyalty thresholds."""
    warehouse = _open_warehouse(spark, options.warehouse)
    source = read_extracts(spark, options.extracts)
    return report(
        spark, corrections.restate(warehouse, source, options.rules, options.as_of)
    )


def _erase(spark: SparkSession, options: Namespace) -> DataFrame:
    """Erase customers deleted at the source. Fail if stale files still need to be removed."""
    deleted_ids = corrections.get_deleted_customer_ids(
        read_extracts(spark, options.extracts)
    )
    warehouse = _open_warehouse(spark, options.warehouse)
    changes, stale_files = corrections.erase(warehouse, deleted_ids, options.as_of)
    for path in stale_files:
        log.warning("remove %s", path)
    if stale_files:
        raise RuntimeError(
            f"the erasure is unfinished until {len(stale_files)} files are removed"
        )
    return report(spark, {"dim_customer": changes})


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the dashboard responses as JSON."""
    warehouse = _open_warehouse(spark, options.warehouse)
    if options.from_changes:
        publish.publish_incremental(warehouse, options.answers, options.year)
    else:
        publish.publish_responses(warehouse.star(), options.answers, options.year)
    return publish.control_totals(spark, options.answers)


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Audit a warehouse's keys and referential integrity."""
    return audit.audit_warehouse_integrity(_read_star(spark, options.warehouse))


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Sync the five star schema tables to the database at REELMART_TARGET_URL."""
    database = Database.from_environment(
        spark, "REELMART_TARGET", connections=options.connections
    )
    return report(
        spark, transfer.export_star(_read_star(spark, options.warehouse), database)
    )


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL query against a warehouse, an extracts directory, or both."""
    if options.warehouse:
        views.register_warehouse_views(_read_star(spark, options.warehouse))
    if options.extracts:
        views.register_source_views(
            read_extracts(spark, options.extracts), options.as_of
        )
    return spark.sql(options.statement, args=dict(options.set))


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query against an extracts directory."""
    query = all_queries()[options.name]
    parameters = signature(query).parameters
    unknown = [name for name, _ in options.set if name not in parameters]
    if unknown:
        raise ValueError(f"{options.name} has no parameter {', '.join(unknown)}")
    kwargs = {
        name: _PARSERS_BY_TYPE.get(parameters[name].annotation, str)(text)
        for name, text in options.set
    }
    return query(spark, options.extracts, **kwargs)


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a streaming job that updates its result from files arriving in an inbox directory."""
    source = read_extracts(spark, options.extracts)
    target = options.target

    def read_stream(table: str) -> DataFrame:
        return read_inbox(spark, options.inbox, table)

    match options.name:
        case "facts":
            warehouse = Warehouse(spark, target)
            job = payments.fact_load(
                read_stream("payments"), source, warehouse, options.as_of, options.rules
            )
        case "revenue":
            job = payments.monthly_revenue(read_stream("payments"), source, target)
        case "segments":
            job = segments.customer_segments(
                read_stream("rentals"), target, options.rules
            )
        case "stock":
            job = stock.store_stock(read_stream("rentals"), source.inventory, target)
        case "unpaid":
            job = unpaid.unpaid_rentals(
                read_stream("rentals"), read_stream("payments"), target
            )
        case "ledger":
            streams = read_stream("rental_messages"), read_stream("payments")
            job = ledger.rental_ledger(*streams, source, target, options.as_of)
        case _:
            job = film_text.film_text_sync(
                read_stream("film_changes"), source.films, target
            )
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()
    return job.result()


def _read_source_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    source = read_verified_extracts(spark, path, ingest.INGESTED_TABLES)
    return {table: source.table(table) for table in ingest.INGESTED_TABLES}


def _read_star(spark: SparkSession, path: str) -> StarSchema:
    return _open_warehouse(spark, path).star()


def _open_warehouse(spark: SparkSession, path: str) -> Warehouse:
    warehouse = Warehouse(spark, path)
    if not warehouse.fact_rental.exists():
        raise FileNotFoundError(f"there is no warehouse at {path}")
    return warehouse


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    argument_specs = {
        "--as-of": {
            "type": date.fromisoformat,
            "default": AS_OF,
            "help": "the day of the run",
        },
        "--calendar": {
            "type": _PARSERS_BY_TYPE[DateRange],
            "default": CALENDAR,
            "metavar": "FIRST,LAST",
        },
        "--rules": {
            "type": _PARSERS_BY_TYPE[BusinessRules],
            "default": RULES,
            "metavar": "FEE,REGULAR,LOYAL",
        },
        "--at": {
            "type": _PARSERS_BY_TYPE[datetime],
            "default": RESTORED_AT,
            "help": "the time of the run",
        },
        "--from-changes": {
            "action": "store_true",
            "help": "read only the facts that changed",
        },
        "--rebuild": {"action": "store_true", "help": "start again from all facts"},
        "number": {"type": int},
        "id": {"type": int},
        "phrases": {"nargs": "+"},
        "keywords": {"nargs": "*"},
        "--require": {
            "action": "append",
            "default": [],
            "help": "a keyword that films must have",
        },
        "--exclude": {
            "action": "append",
            "default": [],
            "help": "a keyword that films must lack",
        },
        "--skip": {
            "action": "append",
            "default": [],
            "help": "pass over this table's rows",
        },
        "--year": {
            "type": int,
            "default": REPORT_YEAR,
            "help": "the year of monthly revenue",
        },
        "--connections": {"type": int, "default": 8, "help": "connections per table"},
        "--multiline": {"action": "store_true", "help": "statements may span lines"},
        "--refresh": {
            "action": "store_true",
            "help": "also revise facts that are stored",
        },
        "--ingested": {
            "action": "store_true",
            "help": "read the rows that ingest accepted",
        },
        "--every": {"help": "keep running at an interval, such as '1 minute'"},
        "--set": {
            "type": _parse_assignment,
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
        },
    }
    parser = ArgumentParser(
        prog="reelmart", description="A film rental data warehouse on Spark."
    )
    parser.add_argument("--output", help="write the result to this new folder")
    parser.add_argument(
        "--format", default="parquet", choices=("parquet", "json", "csv")
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, arguments: str, choices: Sequence[str] = ()
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for argument in arguments.split():
            subparser.add_argument(argument, **argument_specs.get(argument, {}))

    add_command("import-database", _import_database, "extracts --connections")
    add_command("import-dump", _import_dump, "dump extracts --multiline --skip")
    add_command("restore", _restore, "schema dump extracts --at")
    add_command("ingest", _ingest, "extracts ingested")
    add_command(
        "load",
        _load,
        "extracts warehouse --as-of --calendar --refresh --ingested --rules",
    )
    add_command(
        "deliver", _deliver, "number extracts warehouse --as-of --calendar --rules"
    )
    add_command("refresh", _refresh, "warehouse --rebuild")
    add_command("snapshot", _snapshot, "extracts snapshot")
    add_command("capture", _capture, "old new feed")
    add_command("follow", _follow, "snapshot feed warehouse --as-of --calendar --rules")
    add_command("purge", _purge, "extracts requests purged")
    add_command("renumber", _renumber, "extracts requests renumbered")
    add_command("index", _index, "extracts index")
    add_command("search", _search, "index phrases")
    add_command("rank", _rank, "index keywords --require --exclude")
    add_command("arrange", _arrange, "warehouse arranged")
    add_command("find", _find, "id arranged", LOOKUP_COLUMNS)
    add_command("settle", _settle, "matched --extracts --rules")
    add_command("adopt", _adopt, "records warehouse")
    add_command("restate", _restate, "extracts warehouse --as-of --rules")
    add_command("erase", _erase, "extracts warehouse --as-of")
    add_command("publish", _publish, "warehouse answers --year --from-changes")
    add_command("audit", _audit, "warehouse")
    add_command("export", _export, "warehouse --connections")
    add_command("sql", _sql, "statement --warehouse --extracts --as-of --set")
    add_command("query", _query, "extracts --set", sorted(all_queries()))
    add_command(
        "stream", _stream, "extracts inbox target --as-of --every --rules", STREAMS
    )
    return parser
