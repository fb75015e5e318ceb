-- Stripping accents and case stands in for the collation, which it equals for Latin letters.
WITH members AS (
    SELECT unnest(['country', 'city', 'last_name']) AS attribute,
           unnest([country, city, last_name]) AS spelling, customer_id AS member
    FROM {{customer_segments}}
    UNION ALL
    SELECT unnest(['category', 'title']), unnest([category, title]), film_key FROM {{dim_film_load}}
), keyed AS (
    SELECT *, replace(lower(strip_accents(regexp_replace(spelling, ' +$', ''))), 'ß', 'ss') AS alike,
           count(*) OVER (PARTITION BY attribute, spelling) AS uses
    FROM members
), alike_groups AS (
    SELECT attribute, alike, first(spelling ORDER BY uses DESC, spelling) AS label,
           count(DISTINCT spelling) AS spellings, count(*) AS dimension_rows
    FROM keyed
    GROUP BY ALL
), totals AS (
    SELECT attribute, alike, count(*) AS facts, sum(amount) AS revenue,
           count(DISTINCT customer_id) AS customers
    FROM keyed JOIN (
        SELECT unnest(['country', 'city', 'last_name', 'category', 'title']) AS attribute,
               unnest([customer_id, customer_id, customer_id, film_key, film_key]) AS member,
               customer_id, amount
        FROM {{described_facts}}
    ) USING (attribute, member)
    GROUP BY ALL
)
SELECT attribute, label, spellings, dimension_rows, coalesce(facts, 0) AS nb_rentals,
       coalesce(revenue, 0)::DECIMAL(18, 2) AS total_revenue, coalesce(customers, 0) AS nb_customers
FROM alike_groups LEFT JOIN totals USING (attribute, alike)
