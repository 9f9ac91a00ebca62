-- The next batch of each feed that is loaded: one routed record per ticket.
WITH batches AS (
    SELECT feed, conformed.*
    FROM conformed_records
    WHERE feed != 'stream_messages'
      AND coalesce(msg_offset, serial) > source_cursor
      AND NOT (feed = 'stream_archive' AND ticket_number = 0)
    QUALIFY row_number() OVER (
        PARTITION BY feed, ticket_number
        ORDER BY msg_offset DESC, serial DESC, file_name DESC, line_no DESC, write_seq DESC
    ) = 1
), active AS (
    SELECT source_id, source_system_identifier, max(mart_id) AS historic_mart_id,
           arg_max(source_hash_key, mart_id) AS historic_hash_key
    FROM interactions
    GROUP BY ALL
)
SELECT *,
       CASE WHEN historic_mart_id IS NULL THEN 'INSERT'
            WHEN historic_hash_key = source_hash_key THEN 'DUPLICATE'
            ELSE 'UPDATE' END AS router_group
FROM batches
LEFT JOIN active USING (source_id, source_system_identifier)
