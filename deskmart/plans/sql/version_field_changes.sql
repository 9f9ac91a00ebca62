WITH cells AS (
    FROM (SELECT (source_id, source_system_identifier) AS ticket, start_date, mart_id,
                 strftime(interaction_date, '%Y-%m-%d %H:%M:%S') AS interaction_date,
                 COLUMNS(['agent_id', 'support_area_id', 'interaction_status', 'interaction_type',
                          'customer_type_id', 'handle_time', 'work_time',
                          'first_contact_resolution', 'query_status', 'solution_type',
                          'customer_rating'])::VARCHAR
          FROM interaction_mart)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (ticket, start_date, mart_id)))
    )
)
SELECT mart_id, column_name, lag(mart_id) OVER history AS previous_mart_id,
       start_date AS changed_at, lag(cell) OVER history AS old_value, cell AS new_value
FROM cells
WINDOW history AS (PARTITION BY ticket, column_name ORDER BY start_date, mart_id)
QUALIFY previous_mart_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
