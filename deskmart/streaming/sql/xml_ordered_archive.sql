SELECT serial AS archive_id, ticket_number AS stream_record_id, payload AS streaming_data,
       msg_offset
FROM xml_records
QUALIFY serial > greatest(
    (SELECT coalesce(max(a.archive_id), 0) FROM stream_archive a),
    max(serial) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
