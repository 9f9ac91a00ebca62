SELECT serial || '-' || ticket_number AS document_id,
       serial AS serial_number, ticket_number AS interaction_id, write_seq,
       fields[2] AS support_category, fields[3] AS agent_pseudo_name, fields[4] AS contact_date,
       fields[5] AS interaction_status, fields[6] AS interaction_type,
       fields[7] AS type_of_customer, handle_time AS interaction_duration,
       try_cast(regexp_extract(fields[9], '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS total_time,
       fields[10] AS status_of_customer_incident, fields[11] AS resolved_in_first_contact,
       fields[12] AS solution_type,
       try_cast(regexp_extract(fields[13], '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS rating
FROM json_records
QUALIFY write_seq = max(write_seq) OVER (PARTITION BY serial, ticket_number)
