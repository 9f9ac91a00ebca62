WITH changes AS (
    SELECT * FROM routed_batches WHERE router_group != 'DUPLICATE'
), fates AS (
    SELECT m.*, CASE WHEN c.feed IS NULL THEN 'kept' ELSE 'closed' END AS fate
    FROM interactions m
    LEFT JOIN changes c USING (source_id, source_system_identifier)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS fate FROM changes
)
SELECT source_id, source_name,
       count(*) FILTER (fate = 'inserted') AS inserted_rows,
       count(*) FILTER (fate = 'closed') AS closed_rows,
       count(*) FILTER (fate != 'closed') AS active_rows,
       count(*) FILTER (fate != 'closed' AND is_valid_data = 1) AS valid_rows,
       avg(handle_time) FILTER (fate != 'closed') AS avg_handle_time,
       avg(customer_rating) FILTER (fate != 'closed') AS avg_rating,
       avg((first_contact_resolution = 1)::INTEGER) FILTER (fate != 'closed') AS fcr_rate
FROM feed_sources
LEFT JOIN fates USING (source_id)
GROUP BY ALL
