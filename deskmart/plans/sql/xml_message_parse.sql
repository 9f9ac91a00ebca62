SELECT msg_offset, serial AS serial_number, ticket_number AS support_identifier,
       fields[2] AS contact_regarding, fields[3] AS agent_code, fields[4] AS date_of_interaction,
       fields[5] AS status_of_interaction, fields[6] AS type_of_interaction,
       fields[7] AS customer_type, fields[8] AS contact_duration,
       fields[9] AS after_contact_work_time, fields[10] AS incident_status,
       fields[11] AS first_contact_solve, fields[12] AS type_of_resolution,
       fields[13] AS support_rating, time_stamp
FROM xml_records
