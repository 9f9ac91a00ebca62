-- For each feed, the mart as a load of that feed alone leaves it. New rows have no mart_id here.
SELECT feeds.feed,
       m.* REPLACE (
           CASE WHEN r.feed IS NULL THEN m.active_flag ELSE 0 END AS active_flag,
           CASE WHEN r.feed IS NULL THEN m.end_date ELSE TIMESTAMP '2024-05-01' END AS end_date
       )
FROM interaction_mart m,
     unnest(['ticket_lines', 'interaction_docs', 'stream_archive']) AS feeds(feed)
LEFT JOIN routed_batches r
    ON r.feed = feeds.feed AND r.router_group = 'UPDATE' AND m.active_flag = 1
    AND r.source_id = m.source_id AND r.source_system_identifier = m.source_system_identifier
UNION ALL BY NAME
SELECT * EXCLUDE (historic_mart_id, historic_hash_key, router_group),
       (SELECT coalesce(max(data_load_id), 0) + 1 FROM data_loads) AS data_load_id,
       1 AS active_flag, TIMESTAMP '2024-05-01' AS start_date, TIMESTAMP '2099-12-31' AS end_date
FROM routed_batches
WHERE router_group != 'DUPLICATE'
