SELECT DISTINCT * FROM rentals
