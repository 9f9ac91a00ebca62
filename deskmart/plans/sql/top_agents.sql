WITH rated AS (
    SELECT source_id, month, agent_id, count(*) AS ratings, avg(customer_rating) AS avg_rating
    FROM interactions
    WHERE agent_id IS NOT NULL AND interaction_date IS NOT NULL AND customer_rating IS NOT NULL
    GROUP BY ALL
    HAVING ratings >= 5
)
SELECT r.source_id, month,
       row_number() OVER (
           PARTITION BY r.source_id, month ORDER BY avg_rating DESC, ratings DESC, agent_id
       ) AS place,
       agent_id, pseudo_code, ratings, avg_rating
FROM rated r
LEFT JOIN agents USING (agent_id)
QUALIFY place <= 10
