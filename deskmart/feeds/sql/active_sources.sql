-- The active sources, each with its cursor.
SELECT source_name, source_id, coalesce(last_loaded_record_id, 0) AS source_cursor
FROM feed_sources
WHERE active_flag = 1
QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY source_id) = 1
