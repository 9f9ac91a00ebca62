SELECT file_name, line_no, serial AS file_number, ticket_number AS ticket_identifier,
       fields[2] AS support_category, fields[3] AS agent_name, fields[4] AS date_of_call,
       fields[5] AS call_status, fields[6] AS call_type, fields[7] AS type_of_customer,
       handle_time AS duration, work_time, fields[10] AS ticket_status,
       first_contact_resolution AS resolved_in_first_contact, fields[12] AS resolution_category,
       hashed[13] AS rating
FROM csv_records
