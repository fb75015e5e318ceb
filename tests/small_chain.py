"""Synthetic rental chain data, small enough to verify by hand: 2 stores, 4 films and 6 rentals."""

from datetime import date

from tests.builders import rows

AS_OF = date(2005, 9, 1)

TABLES = {
    "addresses": rows(
        "address_id city country", (1, "Lyon", "France"), (2, "Kobe", "Japan")
    ),
    "staff": rows("staff_id", (1,)),
    "stores": rows("store_id", (1,), (2,)),
    "customers": rows("customer_id address_id", (1, 1), (2, 2), (3, 2)),
    "films": rows(
        "film_id title categories rental_duration rental_rate",
        (1, "ALPHA", ["Action"], 3, "2.99"),
        (2, "BETA", ["Comedy", "Action"], 5, "0.99"),
        (3, "GAMMA", ["Comedy"], 3, "4.99"),
        (4, "DELTA", [], 3, "0.99"),
    ),
    "inventory": rows(
        "inventory_id film_id store_id", (1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 4, 2)
    ),
    "rentals": rows(
        "rental_id inventory_id customer_id rental_date return_date",
        (1, 1, 1, "2005-05-24 23:59", "2005-05-28 00:01"),
        (2, 2, 1, "2005-06-01 10:00", "2005-06-06 23:00"),
        (3, 2, 2, "2005-06-10 10:00", "2005-06-19 09:00"),
        (4, 1, 2, "2005-08-22 12:00", None),
        (5, 3, 1, "2005-07-01 10:00", "2005-07-02 10:00"),
        (6, 4, 2, "2005-07-05 10:00", "2005-07-06 10:00"),
    ),
    "payments": rows(
        "payment_id rental_id customer_id amount",
        (1, 1, 1, "3.99"),
        (2, 2, 1, "0.00"),
        (3, 3, 2, "0.99"),
        (4, 3, 2, "4.00"),
        (5, 4, 2, "2.99"),
        (6, 6, 2, "0.99"),
    ),
}
