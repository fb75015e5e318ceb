"""Star schema: a fact table of paid rentals with date, film, customer and store dimensions."""
