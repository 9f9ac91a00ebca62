SELECT *
FROM interaction_mart
WHERE start_date <= '2024-02-01' AND end_date > '2024-02-01'
QUALIFY row_number() OVER (
    PARTITION BY source_id, source_system_identifier ORDER BY start_date DESC, mart_id DESC
) = 1
