WITH days AS (
    SELECT unnest(
               generate_series(min(start_date)::DATE, max(start_date)::DATE, INTERVAL 1 DAY)
           )::DATE AS report_day
    FROM interaction_mart
), calendar AS (
    SELECT * FROM days, (SELECT DISTINCT source_id FROM interaction_mart)
), states AS (
    SELECT c.source_id, report_day, count(mart_id) AS known_tickets,
           count(mart_id) FILTER (query_status IS DISTINCT FROM 'RESOLVED') AS open_tickets
    FROM calendar c
    LEFT JOIN ticket_versions v
        ON v.source_id = c.source_id AND start_date::DATE <= report_day
        AND coalesce(replaced_at::DATE, 'infinity') > report_day
    GROUP BY ALL
)
SELECT *,
       known_tickets - lag(known_tickets, 1, 0) OVER (PARTITION BY source_id ORDER BY report_day)
           AS new_tickets
FROM states
