"""Incrementally maintain the rollups behind the revenue, late-fee and occupancy reports.

These reports use only additive measures, so pre-aggregated facts give the same results. Each
refresh writes a new layer with the sums of added facts minus the sums of removed facts. Report cost
then scales with the size of the calendar and inventory rather than with the fact history.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, StructType

from reelmart.concurrency import run_concurrently
from reelmart.functions.money import total
from reelmart.sources import differences
from reelmart.sources.extracts import land_extract
from reelmart.sources.layers import LayerStore
from reelmart.sources.schemas import COUNT, BOOLEAN, ID, INTEGER, TEXT, columns
from reelmart.warehouse.star import StarSchema
from reelmart.warehouse.storage import Warehouse

_GRAINS = {
    "days": columns(rental_year=INTEGER, date_key=INTEGER, category=TEXT),
    "stock": columns(store_id=ID, film_id=ID, category=TEXT, is_late=BOOLEAN),
}
_MEASURES = columns(
    count_rental=COUNT, amount=DecimalType(18, 2), late_fee=DecimalType(18, 2)
)


class Rollups:
    """A warehouse's pre-aggregated facts, as of the last refresh."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._layers = LayerStore(warehouse.spark, f"{warehouse.path}/rollups")

    def refresh(self, rebuild: bool = False) -> bool:
        """Apply all commits since the last refresh and return whether there were any.

        Retracting updated facts requires reading the superseded files. If those have since been
        removed, the refresh fails; use ``rebuild`` to recompute from all facts.
        """
        table = self._warehouse.fact_rental
        layers = self._layers
        current_position = {"position": differences.position(table)}
        last_position = {} if rebuild else layers.notes
        if current_position == last_position:
            return False
        added_df, removed_df = differences.diff_since(
            table, last_position.get("position", [])
        )
        is_late = col("late_fee") > 0
        retraction_columns = {"is_late": is_late} | {
            name: -col(name) for name in _MEASURES.names
        }
        signed_df = added_df.withColumn("is_late", is_late).unionByName(
            removed_df.withColumns(retraction_columns)
        )
        should_compact = layers.is_deep() and not rebuild

        def write_rollup(grain: str) -> None:
            df = signed_df.select(*_GRAINS[grain].names, *_MEASURES.names)
            df = df.union(self._layered(grain)) if should_compact else df
            land_extract(_sum_signed_rows(df, grain), layer_dir, grain)

        with layers.add(current_position, should_compact or rebuild) as layer_dir:
            run_concurrently(
                table.spark, [partial(write_rollup, grain) for grain in _GRAINS]
            )
        return True

    def by_day(self) -> StarSchema:
        """Return a star schema for ``revenue`` reports, with one fact row per day and category."""
        return self._warehouse.star()._replace(
            fact_rental=_sum_signed_rows(self._layered("days"), "days")
        )

    def by_stock(self) -> StarSchema:
        """Return a star schema with undated facts for ``late_fees`` and all-time ``occupancy``.

        There are at most two fact rows per film and store: one for late rentals, one for the rest.
        """
        facts_df = _sum_signed_rows(self._layered("stock"), "stock")
        undated_df = facts_df.withColumn("date_key", lit(None).cast(INTEGER))
        return self._warehouse.star()._replace(fact_rental=undated_df)

    def _layered(self, grain: str) -> DataFrame:
        return self._layers.read(grain, StructType([*_GRAINS[grain], *_MEASURES]))


def _sum_signed_rows(signed_df: DataFrame, grain: str) -> DataFrame:
    """Sum signed rows at the given grain, dropping groups that net to zero."""
    money_sums = (total(name).alias(name) for name in ("amount", "late_fee"))
    grouped = signed_df.groupBy(*_GRAINS[grain].names)
    totals_df = grouped.agg(F.sum("count_rental").alias("count_rental"), *money_sums)
    return totals_df.where("count_rental != 0 OR amount != 0 OR late_fee != 0")
