SELECT serial AS archive_id, ticket_number AS stream_record_id, payload AS streaming_data
FROM xml_records
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY serial)
UNION ALL
SELECT * FROM stream_archive WHERE archive_id NOT IN (SELECT serial FROM xml_records)
