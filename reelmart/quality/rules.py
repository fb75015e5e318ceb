"""Constraints declared by the operational database that its extracts cannot enforce."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_except, col, length, lit, size

from reelmart.functions.text import split_comma_separated
from reelmart.sources import schemas
from reelmart.warehouse.schemas import PUBLIC_SCHEMAS

# Each table's primary key, followed by its other unique keys.
UNIQUE_KEYS = {
    "addresses": [("address_id",)],
    "stores": [("store_id",), ("manager_staff_id",)],
    "staff": [("staff_id",)],
    "customers": [("customer_id",)],
    "customer_history": [("history_id",)],
    "films": [("film_id",)],
    "film_changes": [("seq",)],
    "actors": [("actor_id",)],
    "film_actors": [("actor_id", "film_id")],
    "inventory": [("inventory_id",)],
    "rentals": [("rental_id",), ("rental_date", "inventory_id", "customer_id")],
    "payments": [("payment_id",)],
}

# Each table's foreign key columns, mapped to the parent tables they reference.
FOREIGN_KEYS = {
    "stores": {"manager_staff_id": "staff", "address_id": "addresses"},
    "staff": {"address_id": "addresses", "store_id": "stores"},
    "customers": {"address_id": "addresses", "store_id": "stores"},
    "film_actors": {"actor_id": "actors", "film_id": "films"},
    "inventory": {"film_id": "films", "store_id": "stores"},
    "rentals": {
        "inventory_id": "inventory",
        "customer_id": "customers",
        "staff_id": "staff",
    },
    "payments": {
        "customer_id": "customers",
        "staff_id": "staff",
        "rental_id": "rentals",
    },
}

# Foreign keys involving the normalised database's lookup tables, which are not in the extracts.
LOOKUP_KEYS = {
    "address": {"city_id": "city"},
    "city": {"country_id": "country"},
    "film": {"language_id": "language", "original_language_id": "language"},
    "film_category": {"film_id": "film", "category_id": "category"},
}

# ON DELETE actions for a referenced row: reject the delete, or set the foreign key to null.
RESTRICT, SET_NULL = "restrict", "set null"


class ForeignKey(NamedTuple):
    """A foreign key column that references the first column of a ``parent`` table."""

    table: str
    column: str
    parent: str
    on_delete: str = RESTRICT


def _build_foreign_keys(
    keys_by_table: dict[str, dict[str, str]],
) -> tuple[ForeignKey, ...]:
    # Payments are kept when their rental is deleted. All other foreign keys restrict deletes.
    return tuple(
        ForeignKey(table, column, parent, SET_NULL if parent == "rentals" else RESTRICT)
        for table, parents in keys_by_table.items()
        for column, parent in parents.items()
    )


REFERENCES = _build_foreign_keys(FOREIGN_KEYS)
LOOKUP_REFERENCES = _build_foreign_keys(LOOKUP_KEYS)

# Nullable columns of the source and warehouse tables. All others are required.
OPTIONAL_COLUMNS = {
    "addresses": ("address2", "postal_code"),
    "staff": ("picture", "email", "password_hash"),
    "customers": ("email", "last_update"),
    "films": (
        "description",
        "release_year",
        "original_language_name",
        "length_minutes",
        "rating",
        "special_features",
        "categories",
    ),
    "rentals": ("return_date",),
    "payments": ("rental_id", "last_update"),
    "dim_film": ("release_year",),
    "dim_store": ("district",),
    "dim_customer": ("email", "date_to"),
}

# Maximum length of each text column, in code points.
TEXT_LENGTHS = {
    "films": {"title": 255},
    "customers": {"first_name": 45, "last_name": 45, "email": 50},
    "staff": {"first_name": 45, "last_name": 45, "email": 50, "username": 16},
    "actors": {"first_name": 45, "last_name": 45},
    "addresses": {
        "address": 50,
        "address2": 50,
        "district": 20,
        "postal_code": 10,
        "phone": 20,
    },
}


def id_column(table: str) -> str:
    """Return the primary key column that other tables reference."""
    return UNIQUE_KEYS[table][0][0]


def required_columns(table: str) -> list[str]:
    """Return the non-nullable columns of an operational or warehouse table."""
    column_names = (schemas.SOURCE_SCHEMAS | PUBLIC_SCHEMAS)[table].names
    return [
        name for name in column_names if name not in OPTIONAL_COLUMNS.get(table, ())
    ]


def domain_violation_conditions(table: str) -> dict[str, Column]:
    """Map each constrained column of a table to a condition that is true for invalid values."""
    max_lengths = TEXT_LENGTHS.get(table, {})
    violations = {
        column: length(column) > limit for column, limit in max_lengths.items()
    }
    if table == "films":
        features = split_comma_separated(col("special_features"))
        unknown_features = array_except(features, lit(list(schemas.SPECIAL_FEATURES)))
        violations |= {
            "rating": ~col("rating").isin(*schemas.RATINGS),
            "special_features": size(unknown_features) > 0,
            "release_year": ~col("release_year").between(*schemas.RELEASE_YEARS),
            "rental_duration": ~col("rental_duration").between(
                *schemas.RENTAL_DURATIONS
            ),
            "length_minutes": ~col("length_minutes").between(*schemas.FILM_LENGTHS),
        }
    if table == "film_changes":
        violations["title"] = col("title").isNull() & (col("op") != "delete")
    return violations
