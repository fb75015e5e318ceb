"""Builders for small test extracts. All names, addresses, emails, phones and passwords are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.sources.extracts import extract_path
from reelmart.sources.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS

# Defaults for required columns that a test omits. Other ID columns default to 1, the rest to null.
_DEFAULTS = {
    "last_update": "2004-01-01",
    "create_date": "2004-01-01",
    "rental_date": "2005-06-01",
    "payment_date": "2005-06-01",
    "changed_at": "2007-01-16",
    "first_name": "ANN",
    "last_name": "LEE",
    "username": "ann",
    "active": True,
    "address": "1 High Street",
    "district": "North",
    "city": "Lyon",
    "country": "France",
    "phone": "",
    "op": "update",
    "title": "ALPHA",
    "language_name": "Kelmic",
    "rental_duration": 3,
    "rental_rate": "2.99",
    "replacement_cost": "19.99",
    "categories": ["Action"],
    "old_film_id": None,
    "amount": "2.99",
}


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build records with the space-separated ``columns``. Omitted columns get defaults on write."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def write_table(path: Path | str, table: str, records: list[dict]) -> None:
    """Write one Parquet file. Decimals and timestamps may be given as strings."""
    schema = to_arrow_schema(FEED_SCHEMAS[table])
    complete_records = [
        {field.name: _get_field_value(field, record) for field in schema}
        for record in records
    ]
    pq.write_table(pa.Table.from_pylist(complete_records, schema), path)


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    """Write all twelve extracts and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_SCHEMAS:
        write_table(extract_path(str(folder), table), table, tables.get(table, []))
    return str(folder)


def make_minimal_tables(**tables: list[dict]) -> dict[str, list[dict]]:
    """Merge ``tables`` over a base of one store, film, inventory item and customer, all with ID 1."""
    single_row_tables = (
        "addresses",
        "stores",
        "staff",
        "customers",
        "films",
        "inventory",
    )
    return {table: [{}] for table in single_row_tables} | tables


def make_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate random tables with key skew, duplicates, orphan keys, ties, and edge-case dates and text."""
    rng = random.Random(seed)
    choice = rng.choice
    texts = [
        "",
        " ",
        "NULL",
        "ALPHA",
        "alpha",
        "ÉLO VARIN",
        "O'HARA-LI",
        "霧の灯",
        "\U0001d49c",
        "～",
        'a "b", (c); \\n\\',
        "tab\tand\r\nbreak",
        "Harbor harborside HARBOR",
        "l'Émigré's carousel",
        "exactly 18 letters",
        "x" * 300,
    ]
    boundary_timestamps = [
        datetime(2003, 12, 30, 9),
        datetime(2004, 2, 29, 12),
        datetime(2005, 1, 1),
        datetime(2005, 4, 3, 2, 30),
        datetime(2005, 12, 31, 23, 59, 59, 999999),
        datetime(2006, 1, 1),
        datetime(2006, 7, 1),
        datetime(2006, 9, 29, 23),
        datetime(2006, 9, 30),
        datetime(2006, 12, 1),
        datetime(2006, 12, 31, 23, 59, 59),
        datetime(2007, 1, 1),
        datetime(2007, 1, 14, 20),
    ]
    categories = ["Noir", "noir", "Noir 2", "Misc. `Shorts`", "Été", "total", "", None]
    features = [
        None,
        "",
        "Trailers",
        "Trailers,Deleted Scenes,Trailers",
        "Trailers,",
        "Bloopers",
    ]
    payloads = [
        None,
        "{}",
        "[]",
        "",
        "null",
        '{"rating": "PG"',
        '{"rating": null, "shelf": {"row": 4}}',
        '{"rental_rate": "2.995", "rental_duration": 4.5}',
        '{"rental_rate": 99.995}',
        '{"rental_duration": null}',
        '{"rental_duration": 256}',
        '{"release_year": "unknown"}',
        '{"release_year": 2155, "special_features": ""}',
        '{"replacement_cost": true}',
        '{"special_features": "Trailers,Commentaries,Trailers"}',
        '{"rating": "pg"}',
        '{"special_features": ["Trailers"]}',
        '{"rating": "R"} and more',
        "{},{}",
    ]

    def make_ids(count: int) -> list[int]:
        return [*range(-1, count - 2), 2**62]

    def make_foreign_key(count: int) -> int:
        return rng.choices([1, choice(make_ids(count)), 9_999_999_999], [30, 66, 4])[0]

    def make_timestamp() -> datetime:
        random_timestamp = datetime(2004, 1, 1) + timedelta(hours=rng.randrange(26_500))
        return choice([choice(boundary_timestamps), random_timestamp])

    def make_person() -> dict:
        return {
            "first_name": choice(texts),
            "last_name": choice(texts),
            "active": choice([True, False]),
        }

    def make_account() -> dict:
        email = choice(
            [None, "", " ", "É@example.org ", "é@example.org", f"{rng.random()}@x.org"]
        )
        created_at = choice([datetime(2003, 1, 1), make_timestamp()])
        foreign_keys = {
            "store_id": make_foreign_key(6),
            "address_id": make_foreign_key(60),
        }
        return (
            make_person() | foreign_keys | {"email": email, "create_date": created_at}
        )

    def add_duplicates(records: list[dict]) -> list[dict]:
        records = records + rng.sample(records, len(records) // 10) + [records[3]] * 40
        return rng.sample(records, len(records))

    def make_rental(rental_id: int) -> dict:
        rented_at = make_timestamp()
        duration = timedelta(
            hours=choice([-30, 0, 5, 72, 96, 200, 1000, rng.randrange(400)])
        )
        return {
            "rental_id": rental_id,
            "rental_date": rented_at,
            "return_date": rented_at + duration if rng.random() < 0.95 else None,
            "inventory_id": make_foreign_key(120),
            "customer_id": make_foreign_key(80),
            "staff_id": make_foreign_key(8),
        }

    def make_payment(payment_id: int) -> dict:
        rental = choice([rentals[5], *rng.sample(rentals, 3)])
        return {
            "payment_id": payment_id,
            "customer_id": choice([rental["customer_id"], make_foreign_key(80)]),
            "staff_id": make_foreign_key(8),
            "rental_id": rng.choices([rental["rental_id"], None, 777_777], [90, 5, 5])[
                0
            ],
            "amount": choice(["0.00", "0.01", "2.99", "4.50", "-2.99", "999.99"]),
            "payment_date": rental["rental_date"]
            + timedelta(hours=choice([-1, 0, 24, 25, 900])),
        }

    rentals = [make_rental(rental_id) for rental_id in make_ids(900)]
    countries = ["a", "Z", "Éire, North", *(f"Land {number}" for number in range(25))]
    return {
        "addresses": [
            {
                "address_id": address_id,
                "address": choice(texts),
                "address2": choice([None, *texts]),
                "district": choice(texts),
                "city": choice(texts[:5]),
                "country": choice(countries),
                "postal_code": choice([None, "007", "12345-678901"]),
                "phone": choice(
                    ["", "n/a", "555-01", "(555) 01", str(rng.getrandbits(40))]
                ),
            }
            for address_id in make_ids(60)
        ],
        "stores": rows(
            "store_id manager_staff_id address_id last_update",
            (-1, 1, 1, "2004-01-01"),
            (0, 404, 2, "2004-01-01"),
            (1, 1, 1, "2005-01-01"),
            (2, 2, 404, "2004-01-01"),
            (3, 3, 3, "2006-01-01"),
            (2**62, 4, 4, "2004-01-01"),
        ),
        "staff": [
            make_account()
            | {"staff_id": staff_id, "username": choice(texts), "picture": picture}
            for staff_id, picture in zip(
                make_ids(8), [None, b"", b"\x00'\xff", None] * 2
            )
        ],
        "customers": [
            make_account() | {"customer_id": customer_id}
            for customer_id in make_ids(70)
        ],
        "customer_history": add_duplicates(
            [
                make_account()
                | {
                    "history_id": n,
                    "customer_id": make_foreign_key(80),
                    "replaced_at": make_timestamp(),
                }
                for n in make_ids(120)
            ]
        ),
        "films": [
            {
                "film_id": film_id,
                "title": choice(texts),
                "description": choice([None, *texts]),
                "release_year": choice([None, 1900, 1901, 2006]),
                "original_language_name": choice([None, "Varnèse"]),
                "rental_duration": choice([-1, 0, 3, 3, 5, 7, 300]),
                "rental_rate": choice(["0.99", "4.99", "99.99"]),
                "length_minutes": choice([None, -1, 90]),
                "rating": choice([None, "G", "PG-13", "pg"]),
                "special_features": choice(features),
                "categories": rng.choices(
                    categories, k=choice([0, 1, 1, 2, 3]) + (film_id == 1)
                ),
                "last_update": choice([datetime(2004, 1, 1), make_timestamp()]),
            }
            for film_id in make_ids(50)
        ],
        "film_changes": add_duplicates(
            [
                {
                    "seq": seq,
                    "op": choice(["insert", "update", "update", "delete", "UPDATE"]),
                    "film_id": make_foreign_key(60),
                    "old_film_id": choice([None, None, None, make_foreign_key(60)]),
                    "title": choice([None, *texts]),
                    "description": choice([None, *texts]),
                    "other_fields": choice(payloads),
                }
                for seq in make_ids(150)
            ]
        ),
        "actors": [make_person() | {"actor_id": actor_id} for actor_id in make_ids(40)],
        "film_actors": rows(
            "actor_id film_id",
            *sorted({(make_foreign_key(40), make_foreign_key(50)) for _ in range(120)}),
        ),
        "inventory": rows(
            "inventory_id film_id store_id",
            *((n, make_foreign_key(50), make_foreign_key(6)) for n in make_ids(120)),
        ),
        "rentals": add_duplicates(rentals),
        "payments": add_duplicates(
            [make_payment(payment_id) for payment_id in make_ids(1200)]
        ),
    }


def _get_field_value(field: pa.Field, record: dict):
    default = _DEFAULTS.get(field.name, 1 if field.name.endswith("_id") else None)
    value = record.get(field.name, default)
    if isinstance(value, str) and pa.types.is_timestamp(field.type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_decimal(field.type):
        return Decimal(value)
    return value
