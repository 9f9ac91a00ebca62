SELECT msg_offset, serial AS serial_number, conformed.*
FROM conformed_records
WHERE feed = 'stream_messages'
