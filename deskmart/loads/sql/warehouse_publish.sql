WITH changes AS (
    SELECT 'interaction_mart' AS table_name,
           count(*) FILTER (mart_id IS NULL) AS added_rows,
           count(*) FILTER (after.active_flag != before.active_flag) AS changed_rows,
           added_rows - changed_rows AS activated
    FROM marts_after_load after
    LEFT JOIN interaction_mart before USING (mart_id)
    WHERE feed = 'ticket_lines'
    UNION ALL
    SELECT 'stream_archive', count(*) FILTER (before IS NULL), count(*) FILTER (after != before), 0
    FROM (SELECT archive_id, (stream_record_id, streaming_data) AS after FROM xml_stream_archive)
    LEFT JOIN (SELECT archive_id, (stream_record_id, streaming_data) AS before FROM stream_archive)
        USING (archive_id)
    UNION ALL
    SELECT 'data_loads', count(*) - count(load_start_date), count(load_start_date), 0
    FROM csv_load_counts
    LEFT JOIN data_loads USING (data_load_id)
    UNION ALL
    SELECT 'feed_sources', 0, count(*), 0 FROM csv_load_counts
)
SELECT table_name,
       row_count + coalesce(added_rows, 0) AS row_count,
       active_rows + coalesce(activated, 0) AS active_rows,
       coalesce(added_rows, 0) AS added_rows,
       coalesce(changed_rows, 0) AS changed_rows
FROM warehouse_setup
LEFT JOIN changes USING (table_name)
