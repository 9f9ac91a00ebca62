-- The sorted handle times that the approximate percentiles are drawn from.
SELECT source_id, month, list(handle_time ORDER BY handle_time) AS times
FROM interactions
WHERE interaction_date IS NOT NULL AND handle_time > 0
GROUP BY ALL
