SELECT agent_id, pseudo_code, a.source_id, count(mart_id) AS interactions,
       avg(handle_time) AS avg_handle_time, avg(work_time) AS avg_work_time,
       avg(customer_rating) AS avg_rating, avg(solved_at_once) AS fcr_rate,
       avg(dropped) AS drop_rate,
       avg((interaction_status = 'TRANSFERRED')::INTEGER) AS transfer_rate
FROM agents a
LEFT JOIN interactions USING (agent_id)
GROUP BY ALL
