from datetime import date

import pytest
from pyspark.sql.functions import col

from reelmart.settings import RULES, BusinessRules
from reelmart.sources.extracts import read_extracts
from reelmart.warehouse.history import backfill_customers, get_customers_as_of
from reelmart.warehouse.storage import open_warehouse
from tests.builders import rows
from tests.support import values


def test_customers_as_of_uses_first_version_replaced_on_or_after_date(make_source):
    source = make_source(
        customers=rows(
            "customer_id first_name create_date",
            (1, "NOW", "2004-01-01"),
            (2, "UNEDITED", "2004-01-01"),
            (3, "TOO NEW", "2006-01-01"),
        ),
        customer_history=rows(
            "history_id customer_id first_name replaced_at",
            (1, 1, "LONG AGO", "2005-12-31 23:59"),
            (3, 1, "SAME SECOND", "2006-01-01"),
            (2, 1, "THEN", "2006-01-01"),
            (4, 4, "DELETED SINCE", "2006-05-01"),
        ),
    )

    assert values(
        get_customers_as_of(source, date(2006, 1, 1)), "customer_id", "first_name"
    ) == [
        (1, "THEN"),
        (2, "UNEDITED"),
        (4, "DELETED SINCE"),
    ]


@pytest.mark.parametrize("rules", [RULES, BusinessRules(regular_from=2, loyal_from=5)])
def test_backfill_matches_sequential_monthly_loads(spark, messy_dir, rules):
    source = read_extracts(spark, messy_dir)
    load_dates = [
        date(2005, 11, 1),
        date(2005, 12, 1),
        date(2006, 1, 1),
        date(2006, 2, 1),
    ]
    replayed_warehouse = open_warehouse(spark)
    backfilled_dim = open_warehouse(spark).dim_customer
    for as_of in load_dates:
        rentals_df = source.rentals.where(col("rental_date") < as_of)
        snapshot = source.replace(
            customers=get_customers_as_of(source, as_of), rentals=rentals_df
        )
        replayed_warehouse.load_customers(snapshot, as_of, rules)

    backfill_customers(source, backfilled_dim, load_dates[0], load_dates[-1], rules)

    assert backfilled_dim.read().where("NOT is_current").count() > 0
    assert values(backfilled_dim.read()) == values(
        replayed_warehouse.dim_customer.read()
    )
    with pytest.raises(ValueError, match="already holds customers"):
        backfill_customers(source, backfilled_dim, load_dates[0], load_dates[-1])
