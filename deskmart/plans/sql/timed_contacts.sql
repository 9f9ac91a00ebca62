-- The interactions with a believable length.
SELECT mart_id, source_id, agent_id, interaction_date AS starts,
       interaction_date + to_seconds(handle_time) AS ends
FROM interactions
WHERE interaction_date IS NOT NULL AND handle_time BETWEEN 1 AND 86400
