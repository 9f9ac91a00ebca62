SELECT serial AS archive_id, msg_offset,
       CASE WHEN a.archive_id IS NOT NULL THEN 'differs'
            WHEN serial < (SELECT max(archive_id) FROM stream_archive) THEN 'skipped'
            ELSE 'waiting' END AS finding
FROM (SELECT * FROM xml_records QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY serial))
LEFT JOIN stream_archive a ON a.archive_id = serial
WHERE (streaming_data = payload AND stream_record_id = ticket_number) IS NOT TRUE
