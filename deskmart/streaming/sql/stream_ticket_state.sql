SELECT ticket_number AS support_identifier, max(serial) AS last_serial,
       last(fields[10] ORDER BY serial, msg_offset) AS incident_status,
       last(fields[3] ORDER BY serial, msg_offset) AS agent_code,
       count(DISTINCT serial) AS serials, min(sent_at) AS first_sent_at,
       min(sent_at) FILTER (fields[10] = 'RESOLVED') AS first_resolved_at
FROM xml_records
WHERE ticket_number != 0
GROUP BY ticket_number
