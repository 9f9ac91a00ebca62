SELECT source_system_identifier,
       CASE WHEN mart_id IS NULL THEN 'INSERTED' ELSE 'CLOSED' END AS change,
       mart_id AS old_mart_id,
       source_hash_key,
       coalesce(
           CASE WHEN mart_id IS NULL THEN
               (SELECT min(data_load_id) FROM data_loads WHERE dag_id = 'manual__2024-04-30') END,
           data_load_id
       ) AS data_load_id,
       is_valid_data, active_flag, start_date, end_date
FROM marts_after_load
WHERE feed = 'ticket_lines'
  AND (mart_id IS NULL OR active_flag = 0 AND mart_id IN (SELECT mart_id FROM interactions))
