SELECT mart_id, source_system_identifier, agent_id, month,
       count(*) OVER (PARTITION BY agent_id, month) AS stratum_rows,
       stratum_rows / least(stratum_rows, 3) AS weight
FROM interactions
WHERE is_valid_data = 1 AND agent_id IS NOT NULL AND interaction_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY agent_id, month ORDER BY source_hash_key, mart_id) <= 3
