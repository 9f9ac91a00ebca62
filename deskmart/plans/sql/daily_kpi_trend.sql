SELECT DISTINCT source_id, contact_day,
       count(*) OVER (PARTITION BY source_id, contact_day) AS interactions,
       count(*) OVER (PARTITION BY source_id, month ORDER BY contact_day) AS month_to_date,
       count(*) OVER week AS interactions_7d,
       avg(handle_time) OVER week AS avg_handle_time_7d,
       avg(customer_rating) OVER week AS avg_rating_7d,
       avg(solved_at_once) OVER week AS fcr_rate_7d
FROM interactions
WHERE interaction_date IS NOT NULL
WINDOW week AS (PARTITION BY source_id ORDER BY contact_day RANGE INTERVAL 6 DAYS PRECEDING)
