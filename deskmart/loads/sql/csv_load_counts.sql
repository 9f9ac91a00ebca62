-- The audit row of the scheduled CSV load, without its measured duration.
SELECT (SELECT coalesce(min(data_load_id) FILTER (dag_id = 'scheduled__2024-05-01'),
                        max(data_load_id) + 1, 1) FROM data_loads) AS data_load_id,
       'scheduled__2024-05-01' AS dag_id,
       'SUCCESS' AS load_status,
       count(*) AS batch_count,
       count(*) FILTER (router_group = 'INSERT') AS insert_count,
       count(*) FILTER (router_group = 'UPDATE') AS update_count,
       count(*) FILTER (router_group = 'DUPLICATE') AS duplicate_count,
       insert_count + update_count AS upsert_count,
       count(*) FILTER (router_group != 'DUPLICATE' AND is_valid_data = 1) AS valid_count,
       upsert_count - valid_count AS invalid_count,
       coalesce(round(100 * valid_count / nullif(upsert_count, 0)), 0)::INTEGER
           AS data_valid_percentage,
       (SELECT max(file_number) FROM csv_new_files) AS last_loaded_record_id
FROM routed_batches
WHERE feed = 'ticket_lines'
HAVING EXISTS (FROM csv_new_files)
