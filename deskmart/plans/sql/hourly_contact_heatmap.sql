WITH contacts AS (
    SELECT *, isodow(interaction_date) AS iso_weekday, hour(interaction_date) AS hour_of_day
    FROM interactions
    WHERE interaction_date IS NOT NULL
), grid AS (
    SELECT *
    FROM (SELECT source_id, count(*) AS total FROM contacts GROUP BY ALL),
         range(1, 8) days(iso_weekday), range(24) hours(hour_of_day)
)
SELECT source_id, iso_weekday, hour_of_day, count(mart_id) AS interactions,
       count(mart_id) / total AS share, avg(handle_time) AS avg_handle_time,
       avg(dropped) AS drop_rate
FROM grid
LEFT JOIN contacts USING (source_id, iso_weekday, hour_of_day)
GROUP BY source_id, iso_weekday, hour_of_day, total
