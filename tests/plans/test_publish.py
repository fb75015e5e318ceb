import json
from datetime import date
from decimal import Decimal
from pathlib import Path

from reelmart.plans.load import load_warehouse
from reelmart.plans.publish import publish_responses, publish_incremental
from reelmart.plans.rollups import Rollups
from reelmart.sources import layers
from reelmart.sources.commits import VersionedOutput
from reelmart.warehouse.star import build_lazy_star
from reelmart.warehouse.storage import Warehouse
from tests import small_chain
from tests.support import values

TITLE = 'L\'ÉTÉ "霧"\n\\'


def read_published_records(spark, output_dir, endpoint):
    release_dir = Path(VersionedOutput(spark, str(output_dir)).current())
    part_files = sorted((release_dir / endpoint).glob("part-*"))
    lines = [
        line for part_file in part_files for line in part_file.read_bytes().splitlines()
    ]
    return [json.loads(line, parse_float=Decimal) for line in lines]


def test_responses_preserve_order_nesting_text_and_decimal_precision(
    spark, make_source, tmp_path
):
    first_film, *other_films = small_chain.TABLES["films"]
    source = make_source(
        **small_chain.TABLES | {"films": [first_film | {"title": TITLE}, *other_films]}
    )
    publish_responses(build_lazy_star(make_source()), str(tmp_path))
    assert read_published_records(spark, tmp_path, "revenue-monthly") == [
        {"data": [], "categories": []}
    ]

    publish_responses(build_lazy_star(source, small_chain.AS_OF), str(tmp_path))

    (revenue,) = read_published_records(spark, tmp_path, "revenue-monthly")
    assert revenue["categories"] == ["Action", "Comedy"]
    assert [month["month_name"] for month in revenue["data"]] == ["Mai", "Juin", "Août"]
    assert revenue["data"][0]["revenues"] == [
        {"category": "Action", "revenue": Decimal("3.99")},
        {"category": "Comedy", "revenue": None},
    ]
    assert [
        row["title"] for row in read_published_records(spark, tmp_path, "top-late-fees")
    ] == ["BETA", TITLE]
    (country_category,) = read_published_records(spark, tmp_path, "country-category")
    assert [
        (cell["country"], cell["category"]) for cell in country_category["data"]
    ] == [
        ("France", "Action"),
        ("France", "Comedy"),
        ("Japan", "Comedy"),
        ("Japan", "Action"),
    ]
    assert [row["top_category"] for row in country_category["summary"]] == [
        "Action",
        "Comedy",
    ]
    (occupancy,) = read_published_records(spark, tmp_path, "occupancy")
    assert [film["title"] for film in occupancy["never_films"]] == ["BETA", "GAMMA"]
    assert [row["pct_never"] for row in occupancy["by_category"]] == [50, 50]
    revenue_by_country = read_published_records(spark, tmp_path, "revenue-by-country")
    assert [row["total_revenue"] for row in revenue_by_country] == [
        Decimal("7.98"),
        Decimal("3.99"),
    ]


def test_incremental_publish_matches_full_publish(
    spark, make_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "DEEPEST", 2)
    source = make_source(**small_chain.TABLES)
    path = str(tmp_path / "warehouse")
    warehouse = Warehouse(spark, path)
    # Late fees accrue on these rentals until the final load shows that some were returned on time.
    open_rentals_df = source.rentals.drop("return_date").to(source.rentals.schema)
    for payment_filter in ("payment_id < 3", "payment_id < 5"):
        partial_source = source.replace(
            rentals=open_rentals_df, payments=source.payments.where(payment_filter)
        )
        load_warehouse(partial_source, warehouse, small_chain.AS_OF)
        assert Rollups(warehouse).refresh()
    load_warehouse(source, warehouse, date(2005, 9, 9), refresh=True)

    publish_incremental(Warehouse(spark, path), str(tmp_path / "kept"))

    publish_responses(warehouse.star(), str(tmp_path / "whole"))
    endpoints = [
        endpoint_dir.name for endpoint_dir in tmp_path.glob("whole/release-*/*")
    ]
    assert len(endpoints) == 6
    for endpoint in endpoints:
        incremental, full = (
            read_published_records(spark, tmp_path / name, endpoint)
            for name in ("kept", "whole")
        )
        assert incremental == full
    rollups = Rollups(warehouse)
    incremental_rows = values(rollups.by_stock().fact_rental)
    assert [rollups.refresh(), rollups.refresh(rebuild=True)] == [False, True]
    assert values(rollups.by_stock().fact_rental) == incremental_rows
