"""Schema definitions for the five warehouse tables."""

from pyspark.sql.types import DecimalType

from reelmart.sources.schemas import DATE, BOOLEAN, ID, INTEGER, TEXT, columns

DIM_DATE = columns(
    date_key=INTEGER,
    full_date=DATE,
    day=INTEGER,
    month=INTEGER,
    month_name=TEXT,
    quarter=INTEGER,
    year=INTEGER,
    day_of_week=INTEGER,
    day_name=TEXT,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
)

DIM_FILM = columns(
    film_key=ID,
    film_id=ID,
    title=TEXT,
    category=TEXT,
    rating=TEXT,
    release_year=INTEGER,
    language=TEXT,
    rental_duration=INTEGER,
)

DIM_CUSTOMER = columns(
    customer_key=ID,
    customer_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    city=TEXT,
    country=TEXT,
    segment=TEXT,
    is_current=BOOLEAN,
    date_from=DATE,
    date_to=DATE,
)

DIM_STORE = columns(
    store_key=ID,
    store_id=ID,
    address=TEXT,
    district=TEXT,
    city=TEXT,
    country=TEXT,
    manager_name=TEXT,
)

# The columns from film_id to customer_country are denormalised from the dimension rows a fact
# references. Those values are immutable, and storing them here lets most reports avoid joining the
# fact table to a dimension too large to broadcast.
FACT_RENTAL = columns(
    rental_key=ID,
    date_key=INTEGER,
    film_key=ID,
    customer_key=ID,
    store_key=ID,
    rental_id=ID,
    inventory_id=ID,
    rental_duration=DecimalType(12, 2),
    amount=DecimalType(12, 2),
    late_fee=DecimalType(12, 2),
    count_rental=INTEGER,
    is_returned=BOOLEAN,
    payment_id=ID,
    film_id=ID,
    category=TEXT,
    customer_id=ID,
    store_id=ID,
    customer_country=TEXT,
    rental_year=INTEGER,
)

PRIMARY_KEYS = {
    "dim_date": "date_key",
    "dim_film": "film_key",
    "dim_customer": "customer_key",
    "dim_store": "store_key",
    "fact_rental": "rental_key",
}

# Schemas common to any warehouse with this model, excluding implementation-specific fact columns.
PUBLIC_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_film": DIM_FILM,
    "dim_customer": DIM_CUSTOMER,
    "dim_store": DIM_STORE,
    "fact_rental": FACT_RENTAL[: FACT_RENTAL.names.index("payment_id")],
}

# Default values, as strings, for columns missing from an input record. Others default to null.
DEFAULTS = {
    "dim_date": {"is_weekend": "false", "is_holiday": "false"},
    "dim_customer": {"is_current": "true"},
    "fact_rental": {"late_fee": "0", "count_rental": "1", "is_returned": "true"},
}
