WITH loads AS (
    SELECT data_load_id, load_status, upsert_count, valid_count, invalid_count,
           count(mart_id) AS mart_rows, count(*) FILTER (is_valid_data = 1) AS mart_valid
    FROM interaction_mart
    FULL JOIN data_loads USING (data_load_id)
    GROUP BY ALL
)
SELECT data_load_id,
       CASE WHEN load_status IS NULL THEN 'no_audit_row'
            WHEN load_status != 'SUCCESS' THEN 'unfinished'
            WHEN (upsert_count = mart_rows AND valid_count = mart_valid
                  AND invalid_count = mart_rows - mart_valid) IS NOT TRUE THEN 'count_mismatch'
       END AS finding,
       mart_rows, mart_valid, upsert_count, valid_count, invalid_count
FROM loads
WHERE finding IS NOT NULL
