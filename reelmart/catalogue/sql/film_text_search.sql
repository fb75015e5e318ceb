SELECT film_id, title, count(*)::INT AS matched_terms FROM {{term_occurrences}} GROUP BY ALL
