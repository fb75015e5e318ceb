"""Check that approximate aggregates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from reelmart.definitions import load_definition
from reelmart.insights import queries
from reelmart.insights.estimates import QUANTILES
from tests.support import connect_duckdb, sample_dir, values


@pytest.fixture(params=["messy", "empty", "large"])
def source_dir(request, messy_dir, empty_dir):
    return {"messy": messy_dir, "empty": empty_dir, "large": sample_dir("sf0.1")}[
        request.param
    ]


def test_approx_active_customers_are_within_five_percent(spark, source_dir):
    exact = connect_duckdb(source_dir).sql(
        f"""SELECT period, category, count(*), count(DISTINCT customer_id)
            FROM (
                SELECT *, unnest([strftime(rental_day, '%Y-%m'), strftime(rental_day, '%Y'), 'all'])
                    AS period
                FROM ({load_definition("described_facts")})
            ) GROUP BY ALL"""
    )

    estimates = values(queries.approx_active_customers(spark, source_dir))

    for estimate, expected in zip(estimates, sorted(exact.fetchall()), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, source_dir):
    exact = connect_duckdb(source_dir).sql(
        f"""SELECT list_max(categories) AS category, allowed_days,
                   list_sort(list(date_sub('second', rental_date, return_date)))
            FROM ({load_definition("film_rentals")}) JOIN films USING (film_id)
            WHERE return_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""
    )

    estimates = values(queries.approx_duration_quantiles(spark, source_dir))

    for estimate, (*group_key, durations) in zip(
        estimates, sorted(exact.fetchall()), strict=True
    ):
        assert estimate[:3] == (*group_key, len(durations))
        for quantile, value in zip(QUANTILES.values(), estimate[3:]):
            assert value in durations
            assert bisect_left(durations, value) / len(durations) <= quantile + 0.005
            assert bisect_right(durations, value) / len(durations) >= quantile - 0.005
