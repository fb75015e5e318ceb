"""Warehouse tables and the methods that load them from the source."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.concurrency import run_concurrently
from reelmart.operators.id_sets import Membership
from reelmart.operators.joins import join_summary
from reelmart.operators.loading import (
    LoadCounts,
    append_with_surrogate_keys,
    merge_scd2,
    filter_new_rows,
    upsert,
)
from reelmart.settings import RULES, DateRange, BusinessRules
from reelmart.sources.entities import stores_with_manager, join_address
from reelmart.sources.extracts import Source
from reelmart.sources.scratch import new_scratch_path, released_steps
from reelmart.sources.tables import Table
from reelmart.warehouse import dimensions, facts, schemas
from reelmart.warehouse.loaded import LoadedRentalIndex
from reelmart.warehouse.star import StarSchema


class Warehouse:
    """The five star schema tables under one directory. A load commits to each table at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.dim_date = self._table("dim_date", schemas.DIM_DATE)
        self.dim_film = self._table("dim_film", schemas.DIM_FILM, "film_key")
        self.dim_store = self._table("dim_store", schemas.DIM_STORE, "store_key")
        # Partition mutable rows separately from immutable ones, so that a merge does not rewrite
        # expired customer versions or returned rentals. Yearly reports prune facts by rental_year.
        self.dim_customer = self._table(
            "dim_customer", schemas.DIM_CUSTOMER, "customer_key", ["is_current"]
        )
        self.fact_rental = self._table(
            "fact_rental",
            schemas.FACT_RENTAL,
            "rental_key",
            ["rental_year", "is_returned"],
        )

    def tables(self) -> dict[str, Table]:
        """Return the tables by name, in load order."""
        return {name: getattr(self, name) for name in StarSchema._fields}

    def star(self) -> StarSchema:
        """Return a snapshot of the committed rows of all five tables, unaffected by later loads.

        Facts commit after the dimension rows they reference, so reading the fact table first ensures
        that every foreign key resolves even while a load is running.
        """
        return StarSchema(
            **{name: table.read() for name, table in reversed(self.tables().items())}
        )

    def lookups(self, source: Source) -> facts.Lookups:
        """Build surrogate key lookups for new facts from the stored dimensions."""
        return facts.build_stored_lookups(source, *self.keyed_dimensions())

    def keyed_dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the film, customer and store dimensions."""
        return self.dim_film.read(), self.dim_customer.read(), self.dim_store.read()

    def loaded_rentals(self) -> LoadedRentalIndex:
        """Return the index of rentals already loaded into the fact table."""
        return LoadedRentalIndex(self.fact_rental, f"{self.path}/loaded_rentals")

    def load_dates(self, calendar: DateRange) -> LoadCounts:
        """Append the dates in ``calendar`` that are missing from the date dimension."""
        new_dates = filter_new_rows(
            dimensions.build_date_dimension(self.spark, calendar),
            self.dim_date,
            "date_key",
        )
        return LoadCounts(0 if new_dates.isEmpty() else self.dim_date.append(new_dates))

    def load_films(self, films: DataFrame) -> LoadCounts:
        """Insert new films. Existing films are not updated, even if the source has changed."""
        new_films = dimensions.build_film_dimension(
            filter_new_rows(films, self.dim_film, "film_id")
        )
        return append_with_surrogate_keys(
            self.dim_film, new_films, ["film_id", "category"]
        )

    def load_customers(
        self,
        source: Source,
        as_of: date,
        rules: BusinessRules = RULES,
        rental_counts: DataFrame | None = None,
    ) -> LoadCounts:
        """Insert new customers and track city, country and segment changes as SCD Type 2 versions."""
        snapshot = dimensions.build_customer_snapshot(
            source, rules, rental_counts
        ).drop("rental_count")
        tracked_columns = dimensions.TRACKED_CUSTOMER_COLUMNS
        return merge_scd2(
            self.dim_customer, snapshot, "customer_id", tracked_columns, as_of
        )

    def load_stores(self, source: Source) -> LoadCounts:
        """Insert new stores. Existing stores are not updated."""
        new_stores = filter_new_rows(
            stores_with_manager(source), self.dim_store, "store_id"
        )
        return append_with_surrogate_keys(self.dim_store, new_stores, ["store_id"])

    def load_dimensions(
        self,
        source: Source,
        as_of: date,
        calendar: DateRange,
        rules: BusinessRules = RULES,
        rental_counts: DataFrame | None = None,
    ) -> dict[str, LoadCounts]:
        """Load the four dimensions, computing them concurrently and committing them in load order.

        See ``dimensions.with_segment`` for ``rental_counts``.
        """
        loaders = {
            "dim_date": lambda: self.load_dates(calendar),
            "dim_film": lambda: self.load_films(source.films),
            "dim_customer": lambda: self.load_customers(
                source, as_of, rules, rental_counts
            ),
            "dim_store": lambda: self.load_stores(source),
        }
        with ExitStack() as deferred_commits:
            for name in reversed(loaders):
                deferred_commits.enter_context(self.tables()[name].log.held())
            return dict(zip(loaders, run_concurrently(self.spark, loaders.values())))

    def load_facts(
        self, source: Source, as_of: date, rules: BusinessRules = RULES
    ) -> LoadCounts:
        """Append facts for rentals that have not been loaded yet.

        Rentals previously skipped because of a missing payment or dimension row are retried. Loaded
        rentals are not updated: use ``refresh_facts`` to pick up their later returns and payments.
        """

        def append_facts(paid_rentals: DataFrame) -> LoadCounts:
            facts_df = facts.build_loadable_rentals(
                paid_rentals, self.lookups(source), as_of, rules
            )
            return append_with_surrogate_keys(
                self.fact_rental, facts_df, facts.FACT_SORT_COLUMNS
            )

        if not self.fact_rental.state().parts:
            return append_facts(facts.paid_rentals(source))
        loaded_index = self.loaded_rentals()
        with released_steps(self.spark):
            pending = Membership(loaded_index.pending(source), "rental_id")
            counts = (
                append_facts(facts.paid_rentals(source, pending.members))
                if pending
                else LoadCounts()
            )
        if counts.inserted:
            loaded_index.catch_up()
        return counts

    def refresh_facts(
        self, source: Source, as_of: date, rules: BusinessRules = RULES
    ) -> LoadCounts:
        """Upsert facts: insert new payments and update the duration and fee of existing facts.

        The upsert input is what an initial load would write now. Customers deleted from the source
        therefore get no new facts, and their existing facts are left unchanged.
        """
        inventory, customers = self.lookups(source)
        customers_in_source = customers.join(
            join_address(source.customers, source), "customer_id", "left_semi"
        )
        paid_rentals = facts.paid_rentals(source, self.without_adopted)
        facts_df = facts.build_loadable_rentals(
            paid_rentals, facts.Lookups(inventory, customers_in_source), as_of, rules
        )
        return upsert(
            self.fact_rental,
            facts_df,
            "payment_id",
            facts.RETURN_MEASURES,
            facts.FACT_SORT_COLUMNS,
        )

    def without_adopted(self, df: DataFrame) -> DataFrame:
        """Filter out rows for rentals migrated from another warehouse.

        Their facts have a null ``payment_id``, so loading by payment would duplicate them.
        """
        migrated_ids = (
            self.fact_rental.read().where("payment_id IS NULL").select("rental_id")
        )
        if migrated_ids.isEmpty():
            return df
        return join_summary(df, migrated_ids.distinct(), ["rental_id"], "left_anti")

    def _table(
        self,
        name: str,
        schema: StructType,
        surrogate_key: str | None = None,
        partition_columns: Sequence[str] = (),
    ) -> Table:
        return Table(
            self.spark, f"{self.path}/{name}", schema, surrogate_key, partition_columns
        )


def open_warehouse(spark: SparkSession, path: str | None = None) -> Warehouse:
    """Open the warehouse at ``path``, defaulting to an empty one in a new scratch directory."""
    return Warehouse(spark, path or new_scratch_path(spark, "warehouse"))
