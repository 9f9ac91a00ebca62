WITH mentions AS (
    SELECT source_id, ticket_number,
           unnest(['support_area', 'agent', 'customer_type']) AS dimension,
           unnest([fields[2], fields[3], fields[7]]) AS name
    FROM feed_records
    JOIN active_sources USING (source_name)
    WHERE feed != 'stream_archive'
)
SELECT source_id, dimension, name AS sent_value,
       count(*) AS records, count(DISTINCT ticket_number) AS tickets,
       (SELECT CASE bool_or(e.source_id = m.source_id)
                   WHEN true THEN 'inactive' WHEN false THEN 'other_source' ELSE 'unknown' END
        FROM dimension_entries e
        WHERE e.dimension = m.dimension AND e.name = m.name) AS cause
FROM mentions m
ANTI JOIN active_names USING (source_id, dimension, name)
WHERE name IS NOT NULL
GROUP BY source_id, dimension, name
