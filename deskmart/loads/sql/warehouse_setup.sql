WITH stored(table_name, id, active_flag, source_id) AS (
    SELECT 'feed_sources', source_id, active_flag, source_id FROM feed_sources
    UNION ALL SELECT 'agents', agent_id, active_flag, source_id FROM agents
    UNION ALL SELECT 'support_areas', support_area_id, active_flag, source_id FROM support_areas
    UNION ALL SELECT 'customer_types', customer_type_id, active_flag, source_id FROM customer_types
    UNION ALL
    SELECT 'data_dictionary', data_dictionary_id, active_flag, source_id FROM data_dictionary
    UNION ALL SELECT 'column_catalog', table_column_id, active_flag, NULL FROM column_catalog
    UNION ALL SELECT 'data_loads', data_load_id, NULL, NULL FROM data_loads
    UNION ALL SELECT 'interaction_mart', mart_id, active_flag, source_id FROM interaction_mart
    UNION ALL SELECT 'stream_archive', archive_id, NULL, NULL FROM stream_archive
)
SELECT table_name,
       count(id) AS row_count,
       coalesce(max(id), 0) + 1 AS next_id,
       CASE WHEN table_name NOT IN ('data_loads', 'stream_archive')
            THEN count(*) FILTER (active_flag = 1) END AS active_rows,
       CASE WHEN table_name NOT IN ('data_loads', 'stream_archive', 'column_catalog')
            THEN count(id) FILTER (source_id NOT IN (SELECT source_id FROM feed_sources)) END
           AS unknown_source_rows
FROM unnest(['feed_sources', 'agents', 'support_areas', 'customer_types', 'data_dictionary',
             'column_catalog', 'data_loads', 'interaction_mart', 'stream_archive']) t(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
