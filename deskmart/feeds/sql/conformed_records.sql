-- The records of active sources, each with a struct of the mart's columns.
SELECT r.*, s.source_cursor,
       struct_pack(
           agent_id := agent.id, r.interaction_date, support_area_id := area.id,
           r.interaction_status, interaction_type := fields[6], customer_type_id := customer.id,
           r.handle_time, r.work_time, r.first_contact_resolution, query_status := fields[10],
           solution_type := fields[12], r.customer_rating
       ) AS business,
       struct_concat(
           struct_pack(
               s.source_id, source_system_identifier := s.source_name || ' - ' || ticket_number
           ),
           business,
           struct_pack(
               source_hash_key := md5(array_to_string([coalesce(t, 'NULL') FOR t IN hashed], '||')),
               is_valid_data := (
                   agent.id + area.id + customer.id + r.handle_time::BIGINT + r.work_time
                       + r.first_contact_resolution + r.customer_rating IS NOT NULL
                   AND r.interaction_date IS NOT NULL
                   AND r.interaction_status || fields[6] || fields[10] || fields[12] IS NOT NULL
               )::INTEGER
           )
       ) AS conformed
FROM feed_records r
JOIN active_sources s USING (source_name)
LEFT JOIN active_names area
    ON area.source_id = s.source_id AND area.dimension = 'support_area' AND area.name = fields[2]
LEFT JOIN active_names agent
    ON agent.source_id = s.source_id AND agent.dimension = 'agent' AND agent.name = fields[3]
LEFT JOIN active_names customer
    ON customer.source_id = s.source_id AND customer.dimension = 'customer_type'
    AND customer.name = fields[7]
