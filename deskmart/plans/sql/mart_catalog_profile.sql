WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM interaction_mart)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), stored AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE interaction_mart)
), listed AS (
    SELECT lower(column_name) AS column_name, field_length, true AS is_listed
    FROM column_catalog
    WHERE active_flag = 1 AND upper(table_name) = 'INTERACTION_MART'
    QUALIFY table_column_id = max(table_column_id) OVER (PARTITION BY lower(column_name))
)
SELECT column_name,
       CASE WHEN is_text IS NULL THEN 'catalog_only'
            WHEN is_listed THEN 'both' ELSE 'table_only' END AS found_in,
       CASE WHEN is_text IS NOT NULL THEN count(cells.column_name) - count(cell) END AS null_rows,
       CASE WHEN is_text IS NOT NULL THEN count(DISTINCT cell) END AS distinct_values,
       CASE WHEN is_text THEN max(length(cell)) END AS max_length,
       CASE WHEN is_text AND field_length IS NOT NULL
            THEN count(*) FILTER (length(cell) > field_length) END AS too_long_rows
FROM (SELECT * FROM stored FULL JOIN listed USING (column_name))
LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text, is_listed, field_length
