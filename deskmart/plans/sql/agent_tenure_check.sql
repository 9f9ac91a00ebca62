WITH placed AS (
    SELECT agent_id, pseudo_code, interaction_date,
           CASE WHEN interaction_date < a.start_date THEN 'before'
                WHEN interaction_date >= a.end_date THEN 'after' END AS side
    FROM interactions
    JOIN agents a USING (agent_id)
    WHERE interaction_date IS NOT NULL
)
SELECT agent_id, pseudo_code, count(*) AS interactions,
       count(*) FILTER (side = 'before') AS before_start,
       count(*) FILTER (side = 'after') AS after_end,
       min(interaction_date) FILTER (side IS NOT NULL) AS first_outside,
       max(interaction_date) FILTER (side IS NOT NULL) AS last_outside
FROM placed
GROUP BY ALL
HAVING count(side) > 0
