WITH names AS (
    SELECT source_id, dimension, name, id FROM active_names
    UNION ALL
    SELECT source_id, dimension, name, new_id FROM decided_requests WHERE outcome = 'added'
), sent AS (
    SELECT conformed.source_id, conformed.source_system_identifier, conformed.source_hash_key,
           unnest(['support_area', 'agent', 'customer_type']) AS dimension,
           unnest([fields[2], fields[3], fields[7]]) AS name
    FROM conformed_records
    WHERE feed != 'stream_messages'
), resolved AS (
    SELECT source_id, source_system_identifier, source_hash_key,
           max(id) FILTER (dimension = 'agent') AS agent,
           max(id) FILTER (dimension = 'support_area') AS area,
           max(id) FILTER (dimension = 'customer_type') AS customer
    FROM sent
    JOIN names USING (source_id, dimension, name)
    GROUP BY ALL
), loaded AS (
    SELECT m.* REPLACE (if(r.feed IS NOT NULL AND active_flag = 1, 0, active_flag) AS active_flag)
    FROM interaction_mart m
    LEFT JOIN routed_batches r ON r.router_group = 'UPDATE'
        AND r.source_id = m.source_id AND r.source_system_identifier = m.source_system_identifier
    UNION ALL BY NAME
    SELECT *, 1 AS active_flag FROM routed_batches WHERE router_group != 'DUPLICATE'
), filled AS (
    SELECT * REPLACE (
               coalesce(agent_id, agent) AS agent_id,
               coalesce(support_area_id, area) AS support_area_id,
               coalesce(customer_type_id, customer) AS customer_type_id
           ),
           list_count([loaded.agent_id, loaded.support_area_id, loaded.customer_type_id]) AS had
    FROM loaded
    JOIN resolved USING (source_id, source_system_identifier, source_hash_key)
)
SELECT source_id, source_system_identifier, mart_id AS old_mart_id, source_hash_key,
       agent_id, support_area_id, customer_type_id,
       (list_count([agent_id, support_area_id, customer_type_id]) - had)::INTEGER AS filled_ids,
       (agent_id + support_area_id + customer_type_id + handle_time::BIGINT + work_time
            + first_contact_resolution + customer_rating IS NOT NULL
        AND interaction_date IS NOT NULL
        AND interaction_status || interaction_type || query_status || solution_type IS NOT NULL
       )::INTEGER AS is_valid_data,
       active_flag
FROM filled
WHERE filled_ids > 0
