"""Merge editors' partial edits into the stored film catalogue as if applied sequentially.

An update inherits the fields it omits, so its result depends on the previous row version, which
may have had any number of ids. Rather than replaying that history in a single task, each update
points to the edit or stored row it is based on. Pointer doubling then resolves all inherited fields
in a logarithmic number of joins.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    nvl2,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from reelmart.catalogue import feed
from reelmart.catalogue.cascade import refused_deletes
from reelmart.catalogue.feed import ATTRIBUTE_FIELDS
from reelmart.functions.arrays import distinct_non_null
from reelmart.operators.membership import filter_by_batch_keys
from reelmart.operators.ordering import with_preceding_max
from reelmart.quality.conform import with_json_keys
from reelmart.sources.schemas import ID, TIMESTAMP, SOURCE_SCHEMAS, TEXT, columns
from reelmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    released_steps,
)
from reelmart.sources.tables import Table

_VALUE_COLUMNS = ("title", "description", *ATTRIBUTE_FIELDS)
CATALOGUE_SCHEMA = columns(
    film_id=ID,
    **{name: SOURCE_SCHEMAS["films"][name].dataType for name in _VALUE_COLUMNS}
    | {"special_features": ArrayType(TEXT)},
    last_update=TIMESTAMP,
)
OUTCOMES_SCHEMA = columns(seq=ID, op=TEXT, film_id=ID, reason=TEXT)

_INITIAL_SEQ = -(2**63) - 1


class Catalogue:
    """The stored ``films`` table and an ``outcomes`` audit log of every change received.

    A rejected change has a ``reason``: the reject reason from ``feed.conform``, "op" for an unknown
    operation, "referenced" for a delete blocked by a child row, or "late" if it arrived after a
    higher ``seq`` had been applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.films = Table(
            spark, f"{path}/films", CATALOGUE_SCHEMA, order_by=["film_id"]
        )
        self.outcomes = Table(
            spark, f"{path}/outcomes", OUTCOMES_SCHEMA, order_by=["seq"]
        )

    def start_from(self, films: DataFrame) -> None:
        """Initialise the catalogue from an extract, without validation, if it does not exist."""
        if not self.films.exists():
            parsed = films.withColumn("special_features", feed.parse_special_features())
            self.films.replace(parsed, batch=_INITIAL_SEQ)

    def apply(self, changes: DataFrame, child_tables: Mapping[str, DataFrame]) -> None:
        """Merge the changes after the last applied ``seq`` in a single commit.

        ``child_tables`` holds the tables whose ``film_id`` blocks a film's deletion, in their state
        before any of the given changes. Replaying a change is a no-op.
        """
        last_applied_seq = self.films.state().last_batch
        is_pending = (
            col("seq") > last_applied_seq
            if last_applied_seq > _INITIAL_SEQ
            else lit(True)
        )
        with released_steps(self.films.spark):
            validated, max_seq = materialize_with_metrics(
                _validate_changes(changes, child_tables), F.max("seq")
            )
            recorded = filter_by_batch_keys(self.outcomes.read(), validated, "seq")
            reason = coalesce("reason", when(~is_pending, "late"))
            new_outcomes = validated.join(recorded, "seq", "left_anti").withColumn(
                "reason", reason
            )
            if not new_outcomes.isEmpty():
                self.outcomes.append(
                    new_outcomes.select(OUTCOMES_SCHEMA.names).repartitionByRange("seq")
                )
            if max_seq is not None and max_seq > last_applied_seq:
                self._merge(validated.where(is_pending & isnull("reason")), max_seq)

    def _merge(self, edits: DataFrame, max_seq: int) -> None:
        events = _expand_edits_to_events(edits)
        affected_ids = materialize(events.select("film_id").distinct())
        existing_rows = materialize(
            filter_by_batch_keys(self.films.read(), affected_ids, "film_id")
        )
        final_rows = materialize(_resolve_final_rows(existing_rows, edits, events))

        def replace_affected_rows(df: DataFrame) -> DataFrame:
            return df.join(affected_ids, "film_id", "left_anti").unionByName(final_rows)

        self.films.rewrite(affected_ids, replace_affected_rows, max_seq)


def _validate_changes(
    changes: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate and parse changes, adding their JSON keys (``named``) and any reject ``reason``."""
    op = col("op")
    upserts = with_json_keys(feed.conform(changes), coalesce("other_fields", lit("{}")))
    other_changes = changes.where(~op.isin("insert", "update") | op.isNull()).distinct()
    validated = materialize(
        upserts.withColumnRenamed("reject_reason", "reason").unionByName(
            other_changes.withColumn("reason", when(~op.eqNullSafe("delete"), "op")),
            True,
        )
    )
    rejected_deletes = refused_deletes(validated.where(isnull("reason")), child_tables)
    flagged = validated.join(
        rejected_deletes.selectExpr("seq", "'referenced' AS refusal"), "seq", "left"
    )
    return flagged.withColumn("reason", coalesce("reason", "refusal")).drop("refusal")


def _expand_edits_to_events(edits: DataFrame) -> DataFrame:
    """Emit one event per edit and id, flagging if it ``writes`` a row and ``reads`` the old one."""
    is_upsert = col("op") != "delete"
    affected_id = col("here")
    ids = distinct_non_null(array("film_id", when(is_upsert, col("old_film_id"))))
    reads_previous = (col("op") == "update") & (
        affected_id == coalesce("old_film_id", "film_id")
    )
    return edits.withColumn("here", explode(ids)).select(
        affected_id.alias("film_id"),
        "seq",
        (is_upsert & (affected_id == col("film_id"))).alias("writes"),
        reads_previous.alias("reads"),
    )


def _resolve_final_rows(
    existing_rows: DataFrame, edits: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the affected ids' rows after all edits. A *version* is an id's row at one ``seq``."""
    null_seq = lit(None).cast(ID).alias("seq")
    version = struct("film_id", "seq").alias("version")
    timelines = events.union(
        existing_rows.select("film_id", null_seq, lit(True), lit(False))
    )
    with_prior = with_preceding_max(
        timelines, ["film_id"], ["seq"], struct("seq", "writes"), "prior"
    )
    origin = struct("film_id", col("prior.seq").alias("seq")).alias("origin")
    origins = with_prior.where(col("reads") & col("prior.writes")).select("seq", origin)
    upserts = edits.where("op != 'delete'").join(origins, "seq", "left")
    versions = materialize(
        upserts.select(
            version, "origin", "named", "changed_at", *_VALUE_COLUMNS
        ).unionByName(
            existing_rows.select("*", null_seq).select(
                version, "last_update", *_VALUE_COLUMNS
            ),
            True,
        )
    )

    resolved = versions.drop(*ATTRIBUTE_FIELDS).join(
        _resolve_inherited_fields(versions), "version"
    )
    full_rows = resolved.withColumn("row", struct("version.film_id", *_VALUE_COLUMNS))
    previous_rows = full_rows.select("version", "row").toDF(
        "version_before", "row_before"
    )
    seq = col("version.seq")
    is_changed = isnull("origin") | (col("row") != col("row_before"))
    seq_and_timestamp = struct(
        seq, nvl2(seq, "changed_at", "last_update").alias("last_update")
    )
    latest = (
        full_rows.join(
            previous_rows, coalesce("origin", "version") == col("version_before")
        )
        .groupBy(col("version.film_id").alias("film_id"))
        .agg(
            F.max(struct(seq.alias("seq"), "row")).alias("last"),
            F.max(when(is_changed, seq_and_timestamp))["last_update"].alias(
                "last_update"
            ),
        )
    )
    id_presence = events.groupBy("film_id").agg(
        max_by("writes", "seq").alias("present")
    )
    return latest.join(id_presence.where("present"), "film_id").select(
        "last.row.*", "last_update"
    )


def _resolve_inherited_fields(versions: DataFrame) -> DataFrame:
    """Resolve each version's typed fields, inheriting omitted ones from its origin.

    Values are wrapped in structs to distinguish an unresolved field from an explicit null.
    """

    def wrap_if_known(name: str) -> Column:
        is_known = isnull("origin") | array_contains("named", name)
        return when(is_known, struct(name)).alias(name)

    is_unresolved = reduce(Column.__or__, map(isnull, ATTRIBUTE_FIELDS))
    state = versions.select("version", "origin", *map(wrap_if_known, ATTRIBUTE_FIELDS))
    while True:
        state, unresolved_count = materialize_with_metrics(
            state, count_if(is_unresolved)
        )
        if not unresolved_count:
            return state.select(
                "version", *(col(name)[name].alias(name) for name in ATTRIBUTE_FIELDS)
            )
        # An edit replaces or removes the row that it reads, so no two versions share an origin.
        ancestors = state.select(
            col("version").alias("origin"), struct("*").alias("earlier")
        )
        with_ancestor = state.where(is_unresolved).join(ancestors, "origin")
        merged_fields = (coalesce(name, f"earlier.{name}") for name in ATTRIBUTE_FIELDS)
        state = state.where(~is_unresolved).union(
            with_ancestor.select("version", "earlier.origin", *merged_fields)
        )
