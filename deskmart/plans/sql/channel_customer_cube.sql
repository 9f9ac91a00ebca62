SELECT source_id, grouping(interaction_type, customer_type_id, solution_type) AS rolled_up,
       interaction_type, customer_type_id, solution_type, count(*) AS interactions,
       avg(handle_time) AS avg_handle_time, avg(customer_rating) AS avg_rating,
       avg(solved_at_once) AS fcr_rate, avg(dropped) AS drop_rate
FROM interactions
GROUP BY source_id, CUBE (interaction_type, customer_type_id, solution_type)
