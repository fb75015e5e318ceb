"""Incrementally maintain the KPI report and the two country reports.

The reports are stored alongside *cells*: partial aggregates per customer version and category. A
refresh computes the before and after cells of the versions affected by a load. It subtracts the
old cells from the reports and adds the new ones, which retracts a closed version's facts without
reading them. A version is counted in a group for as long as it has a cell there, so distinct
counts stay exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from reelmart.functions.money import total
from reelmart.operators.membership import filter_by_batch_keys
from reelmart.sources import differences
from reelmart.sources.extracts import land_extract
from reelmart.sources.layers import LayerStore
from reelmart.sources.schemas import COUNT, BOOLEAN, ID, TEXT, columns
from reelmart.sources.scratch import materialize, released_steps
from reelmart.sources.tables import Table
from reelmart.warehouse.storage import Warehouse

_MONEY_TYPES = {
    "total_revenue": DecimalType(18, 2),
    "total_late_fees": DecimalType(18, 2),
}
_CELL_KEY_COLUMNS = ("customer_key", "country", "category")
_CELLS_SCHEMA = columns(
    customer_key=ID,
    country=TEXT,
    category=TEXT,
    is_current=BOOLEAN,
    nb_rentals=COUNT,
    **_MONEY_TYPES,
)
_GROUP_COLUMNS = ("report", "country", "category")
REPORTS_SCHEMA = columns(
    **dict.fromkeys(_GROUP_COLUMNS, TEXT),
    nb_rentals=COUNT,
    nb_customers=COUNT,
    **_MONEY_TYPES,
    total_films=COUNT,
    total_stores=COUNT,
)


class MaterialisedReports:
    """A warehouse's materialised ``kpis``, ``revenue_by_country`` and ``country_category`` reports.

    All three are stored in one table, so they always reflect the same load.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._layers = LayerStore(warehouse.spark, f"{warehouse.path}/reports")

    def read(self) -> DataFrame:
        """Read all three reports as of the last refresh. Unused grouping keys are empty strings."""
        return self._layers.read_latest("reports", REPORTS_SCHEMA)

    def headline_figures(self) -> DataFrame:
        """Return the materialised result of ``measures.headline_figures``."""
        count_exprs = ("nb_rentals AS total_rentals", "nb_customers AS total_customers")
        return self._report(
            "kpis", *_MONEY_TYPES, *count_exprs, "total_films", "total_stores"
        )

    def country_revenue(self) -> DataFrame:
        """Return the materialised result of ``countries.revenue``."""
        measures = ("total_revenue", "nb_rentals", "nb_customers")
        return self._report("revenue_by_country", "country", *measures)

    def category_cells(self) -> DataFrame:
        """Return the materialised result of ``countries.category_cells``."""
        return self._report(
            "country_category", *_GROUP_COLUMNS[1:], "nb_rentals", "total_revenue"
        )

    def refresh(self, rebuild: bool = False) -> bool:
        """Apply all commits since the last refresh and return whether there were any.

        Retracting updated facts requires reading the superseded files. If those have since been
        removed, the refresh fails; use ``rebuild`` to recompute from all facts.
        """
        warehouse, layers = self._warehouse, self._layers
        # Facts commit last, so reading their position first guarantees that every dimension row
        # they reference is visible.
        current_positions = {
            "fact_rental": differences.position(warehouse.fact_rental),
            "dim_customer": differences.position(warehouse.dim_customer),
            "dim_film": warehouse.dim_film.state().highest_key,
            "dim_store": warehouse.dim_store.state().highest_key,
        }
        last_positions = {} if rebuild else layers.notes
        if current_positions == last_positions:
            return False

        cells = layers.read("cells", _CELLS_SCHEMA)
        reports = self.read()
        if rebuild:
            cells, reports = cells.limit(0), reports.limit(0)
        should_compact = rebuild or layers.is_deep()
        with released_steps(warehouse.spark), layers.add(
            current_positions, should_compact
        ) as layer_dir:
            signed_cells = materialize(self._touched_cells(cells, last_positions))
            deltas = signed_cells.select(
                *_CELL_KEY_COLUMNS, "is_current", *_signed_measures(col("sign"))
            )
            deltas = _sum_signed_cells(
                deltas.union(cells) if should_compact else deltas,
                *_CELL_KEY_COLUMNS,
                "is_current",
            )
            land_extract(deltas.orderBy("customer_key"), layer_dir, "cells")
            dimension_counts = self._new_rows("dim_film", last_positions).agg(
                count("*").alias("total_films")
            )
            store_count = (
                self._new_rows("dim_store", last_positions).agg(count("*")).scalar()
            )
            dimension_counts = dimension_counts.withColumns(
                {"report": lit("kpis"), "total_stores": store_count}
            )
            land_extract(
                _apply_report_deltas(
                    reports, _compute_report_deltas(signed_cells), dimension_counts
                ),
                layer_dir,
                "reports",
            )
        return True

    def _report(self, name: str, *select_exprs: str) -> DataFrame:
        return self.read().where(col("report") == name).selectExpr(*select_exprs)

    def _touched_cells(self, cells: DataFrame, last_positions: dict) -> DataFrame:
        """Return the cells of customer versions that were closed or whose facts changed.

        ``sign`` is -1 for cells before the change and 1 for cells after it.
        """
        fact_position = last_positions.get("fact_rental", [])
        fact_deltas = materialize(
            _fact_changes(self._warehouse.fact_rental, fact_position)
        )
        dim_customer = self._warehouse.dim_customer
        written_versions = differences.read_written_since(
            dim_customer, last_positions.get("dim_customer", [])
        )
        all_closed, newly_closed = (
            df.where("NOT is_current") for df in (dim_customer.read(), written_versions)
        )
        keys = fact_deltas.select("customer_key").union(
            newly_closed.select("customer_key")
        )
        affected_keys = materialize(keys.distinct())

        stored_cells = filter_by_batch_keys(cells, affected_keys, "customer_key")
        old_cells = materialize(
            _sum_signed_cells(stored_cells, *_CELL_KEY_COLUMNS, "is_current")
        )
        affected_closed = filter_by_batch_keys(
            all_closed, affected_keys, "customer_key"
        ).select("customer_key", "is_current")
        new_cells = (
            _sum_signed_cells(
                old_cells.drop("is_current").unionByName(fact_deltas),
                *_CELL_KEY_COLUMNS,
            )
            .join(affected_closed, "customer_key", "left")
            .withColumn("is_current", isnull("is_current"))
        )
        return new_cells.withColumn("sign", lit(1)).unionByName(
            old_cells.withColumn("sign", lit(-1))
        )

    def _new_rows(self, name: str, last_positions: dict) -> DataFrame:
        table = self._warehouse.tables()[name]
        return (
            table.read().where(col(table.key) > last_positions[name])
            if name in last_positions
            else table.read()
        )


def _fact_changes(table: Table, last_position: list[str]) -> DataFrame:
    """Return cell deltas since ``last_position``: added fact files minus removed ones."""

    def to_signed_cells(facts_df: DataFrame, sign: int) -> DataFrame:
        measures = (col("count_rental").cast(COUNT), "amount", "late_fee")
        projected_df = facts_df.select(
            "customer_key", "customer_country", "category", *measures
        )
        return projected_df.toDF(
            *_CELL_KEY_COLUMNS, "nb_rentals", *_MONEY_TYPES
        ).select(*_CELL_KEY_COLUMNS, *_signed_measures(sign))

    added_df, removed_df = differences.diff_since(table, last_position)
    return _sum_signed_cells(
        to_signed_cells(added_df, 1).union(to_signed_cells(removed_df, -1)),
        *_CELL_KEY_COLUMNS,
    )


def _compute_report_deltas(signed_cells: DataFrame) -> DataFrame:
    """Return each customer version's signed before and after contributions per report group."""

    def build_group_key(report: str, *keys: str) -> Column:
        key_columns = (
            col(key) if key in keys else lit("").alias(key)
            for key in _GROUP_COLUMNS[1:]
        )
        return struct(lit(report).alias("report"), *key_columns)

    country_groups = build_group_key("revenue_by_country", "country"), build_group_key(
        "country_category", *_GROUP_COLUMNS[1:]
    )
    groups = when(col("is_current"), array(build_group_key("kpis"), *country_groups))
    exploded_df = signed_cells.select(
        "customer_key",
        "sign",
        *_signed_measures(col("sign")),
        inline(groups.otherwise(array(build_group_key("kpis")))),
    )
    version_totals = _sum_signed_cells(
        exploded_df, *_GROUP_COLUMNS, "customer_key", "sign"
    )
    return version_totals.withColumn("nb_customers", col("sign")).drop(
        "customer_key", "sign"
    )


def _apply_report_deltas(
    reports: DataFrame, deltas: DataFrame, dimension_counts: DataFrame
) -> DataFrame:
    combined_df = reports.unionByName(deltas, True).unionByName(dimension_counts, True)
    has_facts = F.sum("nb_rentals") > 0
    totals_df = (
        combined_df.fillna("", list(_GROUP_COLUMNS))
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("nb_rentals", "nb_customers")
            ),
            *(when(has_facts, total(name)).alias(name) for name in _MONEY_TYPES),
            *(F.sum(name).alias(name) for name in ("total_films", "total_stores")),
        )
    )
    return totals_df.where("nb_rentals > 0 OR report = 'kpis'")


def _signed_measures(sign: Column | int) -> list[Column]:
    return [(col(name) * sign).alias(name) for name in ("nb_rentals", *_MONEY_TYPES)]


def _sum_signed_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """Sum signed cells by ``keys``, dropping groups that net to zero."""
    money_sums = (total(name).alias(name) for name in _MONEY_TYPES)
    totals_df = cells.groupBy(*keys).agg(
        F.sum("nb_rentals").alias("nb_rentals"), *money_sums
    )
    return totals_df.where(
        "nb_rentals != 0 OR total_revenue != 0 OR total_late_fees != 0"
    )
