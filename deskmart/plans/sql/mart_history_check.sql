SELECT source_id, source_system_identifier,
       count(*) AS versions,
       count(*) FILTER (active_flag = 1) AS active_rows,
       count(*) FILTER (start_date > earlier.end_date) AS gap_rows,
       count(*) FILTER (start_date < earlier.end_date) AS overlap_rows,
       count(*) FILTER (source_hash_key = earlier.source_hash_key) AS repeat_rows,
       count(*) FILTER (end_date < start_date) AS reversed_rows,
       count(*) FILTER ((active_flag = 1) != (end_date = '2099-12-31')) AS flag_mismatch_rows
FROM ticket_versions
GROUP BY ALL
HAVING active_rows != 1
    OR greatest(gap_rows, overlap_rows, repeat_rows, reversed_rows, flag_mismatch_rows) > 0
