"""A bitmap index of loaded rental ids, stored alongside the fact table.

Incremental loads must separate the few new rentals in a full extract from the many already loaded.
Comparing bitmaps avoids shuffling either the stored facts or the loaded rentals' source rows.

The fact table remains the source of truth. The index records which files it covers, and ids in any
other files are read from the table, whichever job appended them. If a covered file is rewritten,
the index is invalidated and rebuilt.
"""

from pyspark.sql import DataFrame

from reelmart.operators.id_sets import (
    BITMAP_SCHEMA,
    intersect_and_subtract,
    build_singleton_bitmaps,
    union_bitmaps,
)
from reelmart.sources import differences
from reelmart.sources.extracts import Source, land_extract
from reelmart.sources.layers import LayerStore
from reelmart.sources.tables import Table


class LoadedRentalIndex:
    """A bitmap index of a fact table's rental ids, stored at ``path``."""

    def __init__(self, facts: Table, path: str):
        self._facts = facts
        self._layers = LayerStore(facts.spark, path)

    def pending(self, source: Source) -> DataFrame:
        """Return a bitmap of the ids that have a rental and a payment in the source but no fact."""
        source_bitmaps = [
            build_singleton_bitmaps(df, "rental_id")
            for df in (source.rentals, source.payments)
        ]
        return intersect_and_subtract(source_bitmaps, self._all_ids())

    def catch_up(self) -> None:
        """Add the rental ids of facts that are not yet indexed."""
        layers = self._layers
        watermark = {"covered": differences.position(self._facts)}
        if layers.notes != watermark:
            full_rebuild = layers.is_deep() or not self._covered()
            bitmaps = union_bitmaps(
                self._all_ids() if full_rebuild else self._uncovered_ids()
            )
            with layers.add(watermark, full_rebuild) as folder:
                land_extract(bitmaps.sortWithinPartitions("id_range"), folder, "ids")

    def _all_ids(self) -> DataFrame:
        uncovered = self._uncovered_ids()
        return (
            uncovered.union(self._layers.read("ids", BITMAP_SCHEMA))
            if self._covered()
            else uncovered
        )

    def _uncovered_ids(self) -> DataFrame:
        return build_singleton_bitmaps(
            differences.read_written_since(self._facts, self._covered()), "rental_id"
        )

    def _covered(self) -> list[str]:
        covered = self._layers.notes.get("covered", [])
        return covered if set(covered) <= set(differences.position(self._facts)) else []
