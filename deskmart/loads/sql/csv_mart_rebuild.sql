WITH per_file AS (
    SELECT conformed.*, serial, file_name, uploaded_at
    FROM conformed_records
    WHERE feed = 'ticket_lines'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, ticket_number)
), changes AS (
    SELECT * FROM per_file
    QUALIFY source_hash_key IS DISTINCT FROM lag(source_hash_key)
        OVER (PARTITION BY source_system_identifier ORDER BY serial, file_name)
), started AS (
    SELECT *, row_number() OVER ticket AS version_no, max(uploaded_at) OVER ticket AS start_date
    FROM changes
    WINDOW ticket AS (PARTITION BY source_system_identifier ORDER BY serial, file_name)
)
SELECT * EXCLUDE (serial, file_name, uploaded_at, start_date), file_name,
       (lead(version_no) OVER ticket IS NULL)::INTEGER AS active_flag,
       start_date,
       lead(start_date, 1, TIMESTAMP '2099-12-31') OVER ticket AS end_date
FROM started
WINDOW ticket AS (PARTITION BY source_system_identifier ORDER BY version_no)
