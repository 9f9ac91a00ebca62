-- The rows of the three dimensions in one list.
SELECT 'agent' AS dimension, source_id, pseudo_code AS name, agent_id AS id, active_flag
FROM agents
UNION ALL
SELECT 'support_area', source_id, support_area_name, support_area_id, active_flag
FROM support_areas
UNION ALL
SELECT 'customer_type', source_id, customer_type_name, customer_type_id, active_flag
FROM customer_types
