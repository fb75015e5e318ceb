"""Import another warehouse's five tables, preserving their keys and customer history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, get, lit, size, trim
from pyspark.sql.types import StructType

from reelmart.concurrency import run_concurrently
from reelmart.operators.joins import HotKeys
from reelmart.operators.loading import LoadCounts
from reelmart.quality.conform import conform_to_schema
from reelmart.quality.rules import required_columns
from reelmart.sources.scratch import materialize_with_metrics
from reelmart.warehouse.schemas import DEFAULTS, PRIMARY_KEYS, PUBLIC_SCHEMAS
from reelmart.warehouse.star import StarSchema
from reelmart.warehouse.storage import Warehouse

# Columns copied from each dimension onto the facts that reference it.
_DENORMALISED_COLUMNS = {
    "dim_film": ("film_id", "category"),
    "dim_customer": ("customer_id", "country AS customer_country"),
    "dim_store": ("store_id",),
}


class AdoptionError(ValueError):
    """The input tables are not a valid star schema, or the warehouse is not empty."""


def adopt(warehouse: Warehouse, folder: str) -> dict[str, LoadCounts]:
    """Import the JSON Lines in ``<folder>/<table>`` as the baseline for subsequent loads.

    Nothing is written unless every record matches its schema, primary keys are unique, and each
    fact's film, customer and store exist. Facts commit last; until then the call is safe to retry.
    """
    if warehouse.fact_rental.state().parts:
        raise AdoptionError(f"the warehouse at {warehouse.path} already holds facts")
    read_tasks = [
        partial(_read_validated_table, warehouse, folder, *table)
        for table in PUBLIC_SCHEMAS.items()
    ]
    star = StarSchema(*run_concurrently(warehouse.spark, read_tasks))
    star = star._replace(fact_rental=_add_denormalised_columns(star))
    tables = warehouse.tables()
    return {
        name: LoadCounts(tables[name].replace(df))
        for name, df in star._asdict().items()
    }


def _read_validated_table(
    warehouse: Warehouse, folder: str, table: str, schema: StructType
) -> DataFrame:
    lines = warehouse.spark.read.text(f"{folder}/{table}").where(trim("value") != "")
    # The source allows a null film rating; loads store it so the quality checks can report it.
    required = set(required_columns(table)) - {"rating"}
    parsed = conform_to_schema(
        lines, col("value"), schema, DEFAULTS.get(table, {}), required
    )
    df, invalid_count, example = materialize_with_metrics(
        parsed.drop("value"), count_if(size("invalid") > 0), F.max(get("invalid", 0))
    )
    if invalid_count:
        raise AdoptionError(
            f"{invalid_count} records of {table} are invalid, for example in {example}"
        )
    key = PRIMARY_KEYS[table]
    if duplicate := df.groupBy(key).count().where("count > 1").first():
        raise AdoptionError(f"{table} has {key} {duplicate[key]} more than once")
    return df.drop("invalid")


def _add_denormalised_columns(star: StarSchema) -> DataFrame:
    facts = star.fact_rental
    for table, column_exprs in _DENORMALISED_COLUMNS.items():
        key = PRIMARY_KEYS[table]
        dimension = getattr(star, table).selectExpr(key, *column_exprs)
        foreign_keys = star.fact_rental.select(key).distinct()
        if orphan := foreign_keys.join(dimension, key, "left_anti").first():
            raise AdoptionError(f"a fact has {key} {orphan[key]}, which {table} lacks")
        facts = HotKeys.of(star.fact_rental, key).join(facts, dimension, "rental_key")
    year = expr("int(date_key div 10000)")
    return facts.withColumns(
        {"payment_id": lit(None).cast("long"), "rental_year": year}
    )
