"""Test that every query with an exact result matches its reference SQL definition."""

import re

import pytest
from reelmart.definitions import load_definition
from tests.support import sample_dir

# These queries have no single correct result in SQL and are tested separately.
WITHOUT_DEFINITION = {
    "actor_separation",
    "approx_active_customers",
    "approx_duration_quantiles",
    "catalogue_edit_apply",
    "customer_churn_model",
    "customer_households",
    "customer_taste_clusters",
    "film_follow_on_rank",
    "film_recommendations",
    "late_return_model",
    "store_revenue_forecast",
}
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


def test_unknown_definition_raises():
    with pytest.raises(LookupError, match="no_such_query"):
        load_definition("no_such_query")
