-- Every version with its position in its ticket's history, and the version before it.
SELECT *,
       row_number() OVER ticket AS version_no,
       lag(m) OVER ticket AS earlier,
       lead(start_date) OVER ticket AS replaced_at
FROM interaction_mart m
WINDOW ticket AS (PARTITION BY source_id, source_system_identifier ORDER BY start_date, mart_id)
