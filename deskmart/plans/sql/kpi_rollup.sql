SELECT 3 - grouping(source_id) - grouping(support_area_id) - grouping(month) AS level,
       source_id, support_area_id, month, count(*) AS interactions,
       count(DISTINCT agent_id) AS agents, avg(handle_time) AS avg_handle_time,
       avg(customer_rating) AS avg_rating, avg(solved_at_once) AS fcr_rate
FROM interactions
GROUP BY ROLLUP (source_id, support_area_id, month)
HAVING count(*) > 0
