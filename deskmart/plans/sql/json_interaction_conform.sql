SELECT serial AS serial_number, conformed.*
FROM conformed_records
WHERE feed = 'interaction_docs'
QUALIFY write_seq = max(write_seq) OVER (PARTITION BY serial, ticket_number)
