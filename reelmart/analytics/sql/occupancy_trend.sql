WITH anchors AS (
    SELECT last_day(range) AS anchor FROM range(DATE '2004-01-01', DATE '2007-01-01', INTERVAL 1 MONTH)
), latest AS (
    SELECT anchor, film_id, category, max(rental_day) >= anchor - INTERVAL 3 MONTH AS recent
    FROM anchors JOIN {{described_facts}} ON rental_day <= anchor
    GROUP BY anchor, film_id, category
)
SELECT anchor, category, count(*) AS total, count(*) FILTER (recent) AS in_use,
       count(*) FILTER (NOT recent) AS gone_idle, count(*) FILTER (recent IS NULL) AS not_yet_rented
FROM (SELECT * FROM anchors, {{film_categories}})
LEFT JOIN latest USING (anchor, film_id, category)
GROUP BY ALL
