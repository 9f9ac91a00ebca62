SELECT msg_offset, received_at, fault AS reason, payload
FROM xml_messages
WHERE feed = 'stream_messages' AND fault IS NOT NULL
