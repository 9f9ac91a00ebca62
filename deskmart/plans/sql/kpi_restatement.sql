SELECT source_id, date_trunc('month', f.interaction_date)::DATE AS month, count(*) AS tickets,
       count(*) FILTER (f.source_hash_key != l.source_hash_key) AS revised_tickets,
       avg(f.customer_rating) AS first_avg_rating, avg(l.customer_rating) AS last_avg_rating,
       count(*) FILTER (f.query_status = 'RESOLVED') / count(*) AS first_resolved_rate,
       count(*) FILTER (l.query_status = 'RESOLVED') / count(*) AS last_resolved_rate
FROM ticket_versions f
JOIN ticket_versions l USING (source_id, source_system_identifier)
WHERE f.version_no = 1 AND l.replaced_at IS NULL
GROUP BY ALL
