-- The forecast to beat: each series' mean daily count over the four weeks before.
SELECT source_id, support_area_id, DATE '2024-03-18' + ahead::INTEGER AS forecast_day,
       count(*) FILTER (contact_day - DATE '2024-03-18' = ahead) AS actual,
       count(*) FILTER (DATE '2024-03-18' - contact_day BETWEEN 1 AND 28) / 28 AS forecast
FROM interactions, range(14) days(ahead)
WHERE support_area_id IS NOT NULL
GROUP BY source_id, support_area_id, ahead
HAVING min(contact_day) < '2024-03-18'
