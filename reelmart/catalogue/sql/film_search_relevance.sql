SELECT film_id, title, sum(occurrences * log10((SELECT count(*) FROM films) / holders) ^ 2) AS score
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS holders FROM {{term_occurrences}})
GROUP BY film_id, title
