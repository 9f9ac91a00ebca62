SELECT mart_id, source_name, source_system_identifier, pseudo_code AS agent_code,
       first_name || coalesce(' ' || middle_name, '') || ' ' || last_name AS agent_name,
       support_area_name, customer_type_name, interaction_date, month, interaction_type,
       interaction_status, query_status, solution_type,
       handle_time::BIGINT + work_time AS total_time, first_contact_resolution, customer_rating
FROM named_interactions
LEFT JOIN feed_sources USING (source_id)
WHERE is_valid_data = 1
