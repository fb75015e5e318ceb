SELECT table_name, inserted::BIGINT AS inserted, 0::BIGINT AS versioned
FROM (VALUES
    ('dim_date', DATE '2007-01-01' - DATE '2004-01-01'),
    ('dim_film', (SELECT count(*) FROM {{dim_film_load}})),
    ('dim_customer', (SELECT count(*) FROM {{customer_segments}})),
    ('dim_store', (SELECT count(*) FROM {{dim_store_load}})),
    ('fact_rental', (SELECT count(*) FROM {{described_facts}}))
) received(table_name, inserted)
