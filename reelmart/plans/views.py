"""SQL interface for analysts: named tables, views and functions, with parameterised queries."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from reelmart.analytics import countries, late_fees, occupancy, revenue
from reelmart.catalogue import listings
from reelmart.reports import accounts, directories, sales, stock
from reelmart.settings import AS_OF, REPORT_YEAR
from reelmart.sources.extracts import Source
from reelmart.sources.schemas import SOURCE_SCHEMAS
from reelmart.warehouse.star import StarSchema

Parameters = Mapping[str, Any] | Sequence[Any] | None


def _prior_balance_sql(unit: str) -> str:
    """Build SQL for the balance accrued before the cutoff's ``unit``, within its parent period."""
    period, moment = accounts.period_and_moment(
        unit, "effective + INTERVAL 1 MICROSECOND"
    )
    steps = (
        f"balance_steps_by_{unit} WHERE customer_id = customer AND period = {period}"
    )
    return f"total_before((SELECT first(steps) FROM {steps}), {moment})"


# Each function looks up view rows using only equality predicates, so Spark decorrelates per-row
# calls into equi-joins. Any other comparison with an argument would cause a Cartesian product.
_ROUTINES = (
    """inventory_in_stock(copy BIGINT) RETURNS BOOLEAN RETURN
       coalesce((SELECT min(in_stock) FROM shelf_status WHERE inventory_id = copy), true)""",
    """inventory_held_by_customer(copy BIGINT) RETURNS BIGINT RETURN
       SELECT min(customer_id) FROM copy_holders WHERE inventory_id = copy""",
    """film_in_stock(film BIGINT, store BIGINT) RETURNS TABLE (inventory_id BIGINT) RETURN
       SELECT inventory_id FROM shelf_status
       WHERE film_id = film AND store_id = store AND in_stock""",
    """film_not_in_stock(film BIGINT, store BIGINT) RETURNS TABLE (inventory_id BIGINT) RETURN
       SELECT inventory_id FROM shelf_status
       WHERE film_id = film AND store_id = store AND NOT in_stock""",
    """total_before(
           steps STRUCT<moments: ARRAY<BIGINT>, totals: ARRAY<DECIMAL(18, 2)>>, moment BIGINT
       ) RETURNS DECIMAL(18, 2) RETURN coalesce(get(
           steps.totals,
           int(array_position(sort_array(array_append(steps.moments, moment)), moment)) - 2
       ), 0)""",
    f"""get_customer_balance(customer BIGINT, effective TIMESTAMP_NTZ) RETURNS DECIMAL(18, 2) RETURN
        {" + ".join(map(_prior_balance_sql, accounts.STEP_UNITS))}""",
    """rewards_report(min_purchases INT, min_amount DECIMAL(18, 2)) RETURNS TABLE RETURN
       SELECT customers.*, count_rewardees
       FROM customers
       JOIN last_month_spending USING (customer_id)
       JOIN (
           SELECT count(*) AS count_rewardees, max(true) AS qualifies FROM last_month_spending
           WHERE purchases > min_purchases AND amount > min_amount
       ) ON qualifies = (purchases > min_purchases AND amount > min_amount)
       UNION ALL
       SELECT *, NULL FROM customers
       WHERE if(min_purchases > 0 AND min_amount > 0, false,
                raise_error('both reward thresholds must be above zero'))""",
)


def register_warehouse_views(star: StarSchema, year: int = REPORT_YEAR) -> None:
    """Register the five warehouse tables and four analytic views as temporary views."""
    ranking = late_fees.rank_films_by_store(
        star, late_fees.aggregate_fees_by_film(star.fact_rental)
    )
    store_keys = star.dim_store.select("store_id", "store_key")
    film_keys = star.dim_film.select("film_id", "category", "film_key")
    _name(
        **star._asdict(),
        v_revenue_monthly_category=revenue.aggregate_monthly_by_category(star, year),
        v_top_films_late_fee=ranking.join(store_keys, "store_id"),
        v_country_category=countries.category_cells(star),
        v_occupancy_rate=occupancy.compute_all_time_occupancy(star).join(
            film_keys, ["film_id", "category"]
        ),
    )


def register_source_views(source: Source, as_of: date = AS_OF) -> None:
    """Register the operational tables, report views and SQL functions in the session."""
    _name(
        **{table: source.table(table) for table in SOURCE_SCHEMAS},
        customer_list=directories.customers(source),
        staff_list=directories.staff(source),
        film_list=listings.list_films_with_cast(source),
        film_list_proper_case=listings.list_films_with_cast(source, recase=True),
        actor_info=listings.build_filmographies(source),
        sales_by_store=sales.by_store(source),
        sales_by_film_category=sales.by_category(source),
        shelf_status=stock.shelf_status(source),
        copy_holders=stock.holders(source),
        account_postings=accounts.postings(source),
        **{
            f"balance_steps_by_{unit}": df
            for unit, df in accounts.balance_steps(source).items()
        },
        last_month_spending=accounts.last_month_spending(source, as_of),
    )
    for routine in _ROUTINES:
        source.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {routine}")


def query_warehouse(
    star: StarSchema, sql: str, parameters: Parameters = None
) -> DataFrame:
    """Query the warehouse. Values bound to ``:name`` or ``?`` markers are never parsed as SQL."""
    register_warehouse_views(star)
    return star.fact_rental.sparkSession.sql(sql, args=parameters)


def query_source(source: Source, sql: str, parameters: Parameters = None) -> DataFrame:
    """Query the operational tables, binding parameters as in ``query_warehouse``."""
    register_source_views(source)
    return source.spark.sql(sql, args=parameters)


def _name(**views: DataFrame) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
