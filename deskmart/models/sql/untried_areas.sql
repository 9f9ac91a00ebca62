-- The areas that may be recommended: those of an active agent's source that they never handled.
SELECT agent_id, id AS support_area_id
FROM agents
JOIN active_names USING (source_id)
WHERE active_flag = 1 AND dimension = 'support_area'
EXCEPT
SELECT agent_id, support_area_id FROM interaction_mart
