WITH files AS (
    SELECT file_name, serial, max(uploaded_at) AS complete_at FROM csv_lines GROUP BY ALL
), runs AS (
    SELECT load_time, source_id, source_cursor,
           greatest(source_cursor, (SELECT max(serial) FROM files WHERE complete_at <= load_time))
               AS cursor_after
    FROM active_sources,
         unnest(['2024-04-08', '2024-04-15', '2024-04-22', '2024-05-01']::TIMESTAMP[]) t(load_time)
    WHERE source_name = 'ORV&TEL'
), taken AS (
    SELECT load_time, file_name
    FROM (SELECT *, lag(cursor_after, 1, source_cursor) OVER (ORDER BY load_time) AS cursor_before
          FROM runs)
    JOIN files ON complete_at <= load_time AND serial > cursor_before
), batches AS (
    SELECT load_time, conformed.*
    FROM conformed_records
    JOIN taken USING (file_name)
    QUALIFY row_number() OVER (
        PARTITION BY load_time, ticket_number ORDER BY serial DESC, file_name DESC, line_no DESC
    ) = 1
), compared AS (
    SELECT load_time, source_system_identifier, source_hash_key AS new_hash,
           lag(source_hash_key, 1, stored_hash)
               OVER (PARTITION BY source_system_identifier ORDER BY load_time) AS old_hash
    FROM batches
    LEFT JOIN (
        SELECT source_id, source_system_identifier, arg_max(source_hash_key, mart_id) AS stored_hash
        FROM interactions
        GROUP BY ALL
    ) USING (source_id, source_system_identifier)
), first_changes AS (
    SELECT source_system_identifier, min(load_time) AS changed_at
    FROM compared
    WHERE old_hash IS DISTINCT FROM new_hash
    GROUP BY ALL
)
SELECT r.load_time,
       (SELECT count(*) FROM taken t WHERE t.load_time = r.load_time) AS files,
       cursor_after,
       count(new_hash) FILTER (old_hash IS NULL) AS insert_count,
       count(*) FILTER (old_hash != new_hash) AS update_count,
       count(*) FILTER (old_hash = new_hash) AS duplicate_count,
       (SELECT count(*) FROM first_changes WHERE changed_at <= r.load_time)
           + (SELECT count(*)
              FROM interactions m
              LEFT JOIN first_changes USING (source_system_identifier)
              WHERE m.source_id = r.source_id AND (changed_at <= r.load_time) IS NOT TRUE)
           AS active_rows
FROM runs r
LEFT JOIN compared c ON c.load_time = r.load_time
GROUP BY r.load_time, r.source_id, cursor_after
