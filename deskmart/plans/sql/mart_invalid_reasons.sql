WITH listed AS (
    SELECT source_id, is_valid_data,
           concat_ws(',',
               CASE WHEN agent_id IS NULL THEN 'agent_id' END,
               CASE WHEN interaction_date IS NULL THEN 'interaction_date' END,
               CASE WHEN support_area_id IS NULL THEN 'support_area_id' END,
               CASE WHEN interaction_status IS NULL THEN 'interaction_status' END,
               CASE WHEN interaction_type IS NULL THEN 'interaction_type' END,
               CASE WHEN customer_type_id IS NULL THEN 'customer_type_id' END,
               CASE WHEN handle_time IS NULL THEN 'handle_time' END,
               CASE WHEN work_time IS NULL THEN 'work_time' END,
               CASE WHEN first_contact_resolution IS NULL THEN 'first_contact_resolution' END,
               CASE WHEN query_status IS NULL THEN 'query_status' END,
               CASE WHEN solution_type IS NULL THEN 'solution_type' END,
               CASE WHEN customer_rating IS NULL THEN 'customer_rating' END) AS missing
    FROM interactions
)
SELECT source_id, coalesce(nullif(missing, ''), 'none') AS missing_columns,
       count(*) AS interactions,
       count(*) / sum(count(*)) OVER (PARTITION BY source_id) AS share,
       count(*) FILTER (is_valid_data != (missing = '')::INTEGER) AS wrong_flags
FROM listed
GROUP BY source_id, missing
