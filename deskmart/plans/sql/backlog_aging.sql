WITH tickets AS (
    SELECT source_id, count(*) AS versions,
           last(query_status ORDER BY start_date, mart_id) AS query_status,
           last(support_area_id ORDER BY start_date, mart_id) AS support_area_id,
           date_sub('day', min(start_date), TIMESTAMP '2024-04-01') AS age
    FROM interaction_mart
    WHERE start_date <= '2024-04-01'
    GROUP BY source_id, source_system_identifier
)
SELECT source_id, support_area_id,
       CASE WHEN age >= 90 THEN '90+' WHEN age >= 30 THEN '30-89'
            WHEN age >= 7 THEN '7-29' ELSE '0-6' END AS age_band,
       count(*) AS open_tickets, count(*) FILTER (versions = 1) AS never_updated,
       max(age) AS oldest_days
FROM tickets
WHERE query_status IS DISTINCT FROM 'RESOLVED'
GROUP BY ALL
