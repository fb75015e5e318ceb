"""Declared schemas of the twelve tables extracted from the operational database."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INTEGER = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Allowed values for a film's rating and special features.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
SPECIAL_FEATURES = ("Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes")

# Inclusive (min, max) bounds for the film catalogue's numeric columns.
RELEASE_YEARS = (1901, 2155)
RENTAL_DURATIONS = (0, 255)
FILM_LENGTHS = (0, 65535)


def columns(**column_types: DataType) -> StructType:
    """Build a schema from the given column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SOURCE_SCHEMAS = {
    "addresses": columns(
        address_id=ID,
        address=TEXT,
        address2=TEXT,
        district=TEXT,
        city=TEXT,
        country=TEXT,
        postal_code=TEXT,
        phone=TEXT,
        last_update=TIMESTAMP,
    ),
    "stores": columns(
        store_id=ID, manager_staff_id=ID, address_id=ID, last_update=TIMESTAMP
    ),
    "staff": columns(
        staff_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        address_id=ID,
        picture=BinaryType(),
        email=TEXT,
        store_id=ID,
        active=BOOLEAN,
        username=TEXT,
        password_hash=TEXT,
        last_update=TIMESTAMP,
    ),
    "customers": columns(
        customer_id=ID,
        store_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        address_id=ID,
        active=BOOLEAN,
        create_date=TIMESTAMP,
        last_update=TIMESTAMP,
    ),
    "customer_history": columns(
        history_id=ID,
        customer_id=ID,
        op=TEXT,
        replaced_at=TIMESTAMP,
        store_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        address_id=ID,
        active=BOOLEAN,
        create_date=TIMESTAMP,
    ),
    "films": columns(
        film_id=ID,
        title=TEXT,
        description=TEXT,
        release_year=INTEGER,
        language_name=TEXT,
        original_language_name=TEXT,
        rental_duration=INTEGER,
        rental_rate=DecimalType(4, 2),
        length_minutes=INTEGER,
        replacement_cost=DecimalType(5, 2),
        rating=TEXT,
        special_features=TEXT,
        categories=ArrayType(TEXT),
        last_update=TIMESTAMP,
    ),
    "film_changes": columns(
        seq=ID,
        op=TEXT,
        film_id=ID,
        old_film_id=ID,
        title=TEXT,
        description=TEXT,
        other_fields=TEXT,
        changed_at=TIMESTAMP,
    ),
    "actors": columns(
        actor_id=ID, first_name=TEXT, last_name=TEXT, last_update=TIMESTAMP
    ),
    "film_actors": columns(actor_id=ID, film_id=ID, last_update=TIMESTAMP),
    "inventory": columns(
        inventory_id=ID, film_id=ID, store_id=ID, last_update=TIMESTAMP
    ),
    "rentals": columns(
        rental_id=ID,
        rental_date=TIMESTAMP,
        inventory_id=ID,
        customer_id=ID,
        return_date=TIMESTAMP,
        staff_id=ID,
        last_update=TIMESTAMP,
    ),
    "payments": columns(
        payment_id=ID,
        customer_id=ID,
        staff_id=ID,
        rental_id=ID,
        amount=DecimalType(5, 2),
        payment_date=TIMESTAMP,
        last_update=TIMESTAMP,
    ),
}

# Streaming input schemas: the source tables, plus rentals as separate check-out and return events.
FEED_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "rental_messages": columns(
        rental_id=ID,
        rental_date=TIMESTAMP,
        inventory_id=ID,
        customer_id=ID,
        staff_id=ID,
        return_date=TIMESTAMP,
    ),
}

# Database defaults, as strings, for columns omitted on insert. Other columns default to null.
SOURCE_DEFAULTS = {
    "staff": {"active": "true"},
    "customers": {"active": "true"},
    "films": {
        "rental_duration": "3",
        "rental_rate": "4.99",
        "replacement_cost": "19.99",
        "rating": "G",
    },
}
