SELECT time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(hours) AS window_start,
       fields[2] AS support_area, count(*) AS messages,
       count(*) FILTER (fields[5] = 'CUSTOMER DROPPED') AS dropped, dropped / messages AS drop_rate
FROM xml_records, unnest([0, 6, 12, 18]) shifts(hours)
WHERE fields[2] IS NOT NULL AND fields[5] IS NOT NULL
GROUP BY window_start, support_area
HAVING messages >= 5 AND 5 * dropped >= messages
