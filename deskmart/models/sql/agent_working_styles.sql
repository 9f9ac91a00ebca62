-- The measures by which agents are sorted into segments.
SELECT agent_id, count(*) AS interactions, avg(handle_time) AS avg_handle_time,
       avg(solved_at_once) AS fcr_rate, avg(customer_rating) AS avg_rating
FROM interactions
WHERE handle_time BETWEEN 1 AND 3600 AND agent_id IS NOT NULL
  AND first_contact_resolution IS NOT NULL AND customer_rating IS NOT NULL
GROUP BY agent_id
HAVING count(*) >= 10
