SELECT ticket_number AS ticket_identifier, file_name, line_no, fields[3] AS agent_name,
       interaction_date, handle_time, fields[10] AS query_status, customer_rating,
       count(*) OVER (PARTITION BY ticket_number) AS records
FROM csv_records
QUALIFY row_number() OVER (
    PARTITION BY ticket_number ORDER BY serial DESC, file_name DESC, line_no DESC
) = 1
