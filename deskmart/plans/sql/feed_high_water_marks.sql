WITH serials AS (
    SELECT feed, serial, ticket_number FROM feed_records WHERE feed != 'stream_archive'
    UNION ALL
    SELECT 'stream_archive', archive_id, stream_record_id FROM stream_archive
), cursors AS (
    SELECT feed, coalesce(source_cursor, 0) AS source_cursor
    FROM (VALUES ('ticket_lines', 'ORV&TEL'), ('interaction_docs', 'KARTUMO'),
                 ('stream_messages', 'FAREWISP'), ('stream_archive', 'FAREWISP'))
        feeds(feed, source_name)
    LEFT JOIN active_sources USING (source_name)
)
SELECT feed, count(serial) AS records, coalesce(max(serial), 0) AS max_serial,
       coalesce(max(ticket_number), 0) AS max_ticket, source_cursor,
       count(*) FILTER (serial > source_cursor) AS waiting_records
FROM cursors
LEFT JOIN serials USING (feed)
GROUP BY feed, source_cursor
