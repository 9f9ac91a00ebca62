WITH sides AS (
    SELECT *, true AS in_batch FROM csv_ticket_conform
    UNION ALL BY NAME
    SELECT m.*, false AS in_batch
    FROM interactions m
    JOIN active_sources USING (source_id)
    WHERE source_name = 'ORV&TEL'
), cells AS (
    SELECT in_batch,
           unnest(['interaction_status', 'interaction_type', 'query_status',
                   'first_contact_resolution', 'customer_rating']) AS column_name,
           unnest([interaction_status, interaction_type, query_status,
                   first_contact_resolution::VARCHAR, customer_rating::VARCHAR]) AS column_value
    FROM sides
), counted AS (
    SELECT column_name, column_value,
           count(*) FILTER (in_batch) AS batch_rows, count(*) FILTER (NOT in_batch) AS base_rows,
           batch_rows / nullif((SELECT count(*) FROM sides WHERE in_batch), 0) AS batch_share,
           base_rows / nullif((SELECT count(*) FROM sides WHERE NOT in_batch), 0) AS base_share
    FROM cells
    GROUP BY column_name, column_value
)
SELECT *, batch_share / nullif(base_share, 0) AS share_ratio FROM counted
