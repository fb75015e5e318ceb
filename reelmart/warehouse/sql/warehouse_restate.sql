SELECT customer_id, segment AS old_segment,
       CASE WHEN rental_count >= 20 THEN 'Fidèle' WHEN rental_count >= 6 THEN 'Régulier'
            ELSE 'Occasionnel' END AS new_segment,
       if(old_segment = new_segment, DATE '2007-01-15', DATE '2007-01-16') AS version_from,
       coalesce(fees, 0)::DECIMAL(18, 2) AS old_late_fees,
       (old_late_fees * 1.5)::DECIMAL(18, 2) AS new_late_fees, coalesce(late, 0) AS restated_facts
FROM {{customer_segments}}
LEFT JOIN (
    SELECT customer_id, sum(late_fee) AS fees, count(*) FILTER (late_fee > 0) AS late
    FROM {{fact_rental_load}} GROUP BY ALL
) USING (customer_id)
