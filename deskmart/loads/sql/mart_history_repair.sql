WITH kept AS (
    SELECT *,
           (lead(mart_id) OVER ticket IS NULL)::INTEGER AS new_flag,
           lead(start_date, 1, TIMESTAMP '2099-12-31') OVER ticket AS new_end
    FROM ticket_versions
    WHERE source_hash_key IS DISTINCT FROM earlier.source_hash_key
    WINDOW ticket AS (PARTITION BY source_id, source_system_identifier ORDER BY version_no)
)
SELECT mart_id, source_id, source_system_identifier, 'corrected' AS repair,
       new_flag AS active_flag, new_end AS end_date
FROM kept
WHERE new_flag != kept.active_flag OR new_end != kept.end_date
UNION ALL
SELECT mart_id, source_id, source_system_identifier, 'removed', NULL, NULL
FROM ticket_versions
WHERE source_hash_key = earlier.source_hash_key
