"""A clustered copy of the fact table for fast lookups by customer, film or store.

The warehouse stores facts in load order, so each lookup would need a full scan. This copy is
Z-ordered by the three ids. Parquet statistics then prune most row groups, and dictionaries and
Bloom filters prune those whose min/max range covers an id they do not contain.

After a load, only the changed rows are clustered and written as a new layer. An updated or deleted
fact is written again with ``retracted`` set, so any lookup that finds it also finds its retraction.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from reelmart.operators.clustering import sort_by_z_order
from reelmart.operators.joins import HotKeys
from reelmart.operators.ordering import number_rows
from reelmart.sources import differences
from reelmart.sources.extracts import extract_path
from reelmart.sources.layers import LayerStore
from reelmart.sources.schemas import BOOLEAN, TEXT, columns
from reelmart.sources.scratch import (
    checkpoint,
    materialize,
    materialize_with_metrics,
    released_steps,
)
from reelmart.warehouse.schemas import FACT_RENTAL
from reelmart.warehouse.star import StarSchema
from reelmart.warehouse.storage import Warehouse

log = logging.getLogger(__name__)

LOOKUP_COLUMNS = ("customer_id", "film_id", "store_id")
# A lookup reads at most one row group per matching fact.
ROWS_PER_GROUP = 100_000

_CLUSTERED_FACT_SCHEMA = StructType(
    [*FACT_RENTAL, *columns(title=TEXT, retracted=BOOLEAN)]
)


class LookupResult(NamedTuple):
    """The facts matching a lookup, with the number of rows scanned and the total stored."""

    facts: DataFrame
    rows_read: int
    rows_stored: int


class FactIndex:
    """Z-ordered facts stored under one directory, each enriched with its film's ``title``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._layers = LayerStore(spark, path)

    def arrange(self, star: StarSchema, rows_per_group: int = ROWS_PER_GROUP) -> int:
        """Rebuild the index from all facts in ``star`` and return the row count."""
        return self._add(star, rows_per_group, {})

    def catch_up(
        self, warehouse: Warehouse, rows_per_group: int = ROWS_PER_GROUP
    ) -> int:
        """Index the warehouse's changes since the last refresh; return the number of rows written.

        The index is fully rebuilt on the first call and whenever too many layers accumulate.
        Files superseded by an update must not have been removed yet.
        """
        table = warehouse.fact_rental
        metadata = self._layers.notes
        watermark = {
            "warehouse": warehouse.path,
            "position": differences.position(table),
        }
        star = warehouse.star()
        if watermark.items() <= metadata.items():
            return 0
        if self._layers.is_deep() or metadata.get("warehouse") != warehouse.path:
            return self._add(star, rows_per_group, watermark)
        with released_steps(self._spark):
            changes = materialize(
                differences.diff_since(table, metadata["position"]).net("retracted")
            )
            return self._add(star, rows_per_group, metadata | watermark, changes)

    def find(self, lookup_by: str, id_: int) -> LookupResult:
        """Return all facts for a customer, film or store id. An unknown id matches no rows.

        A customer lookup includes the facts of all their SCD2 versions.
        """
        if lookup_by not in LOOKUP_COLUMNS:
            raise ValueError(
                f"facts are found by {', '.join(LOOKUP_COLUMNS)}, not by {lookup_by}"
            )
        if not self._layers.notes:
            raise FileNotFoundError(f"no facts have been arranged at {self._path}")
        matching = self._layers.read("facts", _CLUSTERED_FACT_SCHEMA).where(
            col(lookup_by) == id_
        )
        checkpointed = checkpoint(matching)
        facts = checkpointed.where("NOT retracted").drop("retracted")
        if self._layers.notes["retractions"]:
            facts = facts.exceptAll(checkpointed.where("retracted").drop("retracted"))
        result = LookupResult(
            facts, _count_scanned_rows(matching), self._layers.notes["rows"]
        )
        log.info(
            "%s %d: read %d of %d facts",
            lookup_by,
            id_,
            result.rows_read,
            result.rows_stored,
        )
        return result

    def _add(
        self,
        star: StarSchema,
        rows_per_group: int,
        metadata: dict,
        changes: DataFrame | None = None,
    ) -> int:
        """Append ``changes`` as a layer or, if omitted, replace all layers with a full snapshot."""
        full_rebuild = changes is None
        titles = star.dim_film.select("film_key", "title")
        facts = (
            star.fact_rental.withColumn("retracted", lit(False))
            if full_rebuild
            else changes
        )
        enriched = HotKeys.of(facts, "film_key").join(
            facts, titles, "rental_key", "left"
        )
        options = {"parquet.block.row.count.limit": rows_per_group}
        for name in LOOKUP_COLUMNS:
            options[f"parquet.bloom.filter.enabled#{name}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{name}"] = rows_per_group
        with released_steps(self._spark):
            df, row_count, retraction_count = materialize_with_metrics(
                enriched.select(_CLUSTERED_FACT_SCHEMA.names),
                count("*"),
                count_if("retracted"),
            )
            writer = sort_by_z_order(df, LOOKUP_COLUMNS, "rental_key").write.options(
                **options
            )
            totals = {
                "rows": metadata.get("rows", 0) + row_count,
                "retractions": metadata.get("retractions", 0) + retraction_count,
            }
            with self._layers.add(metadata | totals, full_rebuild) as folder:
                writer.parquet(extract_path(folder, "facts"))
        return row_count


def get_representative_ids(facts: DataFrame, lookup_by: str) -> list[int]:
    """Return the ids with the highest, median and lowest fact counts, breaking ties by ascending id."""
    negated_counts = facts.groupBy(lookup_by).agg((-count("*")).alias("rank"))
    ranked, id_count = number_rows(negated_counts, ["rank", lookup_by], "position")
    selected = ranked.where(
        col("position").isin(1, (id_count + 1) // 2, id_count)
    ).orderBy("position")
    return [row[lookup_by] for row in selected.collect()]


def _count_scanned_rows(executed_df: DataFrame) -> int:
    """Return the number of rows output by an executed query's file scans, before filtering."""
    scans = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
