SELECT date_trunc('hour', interaction_date) AS hour_start, support_area_id,
       count(*) AS interactions, avg(handle_time) AS avg_handle_time,
       avg(customer_rating) AS avg_rating, avg(first_contact_resolution) AS fcr_rate
FROM (SELECT DISTINCT payload, conformed.* FROM conformed_records WHERE feed = 'stream_messages')
WHERE interaction_date IS NOT NULL
GROUP BY ALL
