-- The active versions with the names behind their ids, and their bare ticket number.
SELECT m.*, a.pseudo_code, a.first_name, a.middle_name, a.last_name,
       s.support_area_name, c.customer_type_name,
       CASE WHEN contains(source_system_identifier, ' - ')
            THEN substr(source_system_identifier, strpos(source_system_identifier, ' - ') + 3)
            ELSE source_system_identifier END AS ticket
FROM interactions m
LEFT JOIN agents a USING (agent_id)
LEFT JOIN support_areas s USING (support_area_id)
LEFT JOIN customer_types c USING (customer_type_id)
