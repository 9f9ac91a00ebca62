WITH states AS (
    SELECT *
    FROM interaction_mart
    JOIN unnest(['2024-01-01', '2024-03-01']::TIMESTAMP[]) moments(moment)
        ON start_date <= moment AND end_date > moment
    QUALIFY row_number() OVER (
        PARTITION BY moment, source_id, source_system_identifier
        ORDER BY start_date DESC, mart_id DESC
    ) = 1
)
SELECT source_id, source_system_identifier,
       CASE WHEN o.mart_id IS NULL THEN 'added'
            WHEN n.mart_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.mart_id AS old_mart_id, n.mart_id AS new_mart_id,
       o.query_status AS old_query_status, n.query_status AS new_query_status
FROM (SELECT * FROM states WHERE moment = '2024-01-01') o
FULL JOIN (SELECT * FROM states WHERE moment = '2024-03-01') n
    USING (source_id, source_system_identifier)
WHERE o.source_hash_key IS DISTINCT FROM n.source_hash_key
