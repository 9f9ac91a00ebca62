SELECT msg_offset, received_at, serial AS serial_number, ticket_number AS support_identifier
FROM xml_records
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY payload)
