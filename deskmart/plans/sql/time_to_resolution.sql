WITH resolutions AS (
    SELECT *
    FROM ticket_versions
    WHERE query_status = 'RESOLVED'
    QUALIFY version_no = min(version_no) OVER (PARTITION BY source_id, source_system_identifier)
), areas AS (
    SELECT source_id, o.support_area_id, count(*) AS tickets, count(r.mart_id) AS resolved_tickets,
           avg(r.version_no) AS avg_versions,
           list_sort(list(epoch(r.interaction_date - o.interaction_date))
                     FILTER (r.interaction_date >= o.interaction_date)) AS times
    FROM ticket_versions o
    LEFT JOIN resolutions r USING (source_id, source_system_identifier)
    WHERE o.version_no = 1
    GROUP BY ALL
)
SELECT * EXCLUDE (times),
       times[ceil(0.5 * len(times))::BIGINT] AS median_seconds,
       times[ceil(0.9 * len(times))::BIGINT] AS p90_seconds
FROM areas
