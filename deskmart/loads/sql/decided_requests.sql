-- The stewards' requests, each with its outcome and the id that it is given.
WITH checked AS (
    SELECT *, dimension = 'agent' AS is_agent,
           CASE WHEN coalesce(dimension, '') NOT IN ('agent', 'support_area', 'customer_type')
                    THEN 'bad_dimension'
                WHEN coalesce(name, '') = ''
                    OR is_agent AND '' IN (coalesce(first_name, ''), coalesce(last_name, ''))
                    THEN 'missing_value'
                WHEN length(name) > 255 OR is_agent
                    AND greatest(length(first_name), length(middle_name), length(last_name)) > 255
                    THEN 'too_long'
                WHEN NOT EXISTS (FROM feed_sources s WHERE s.source_id = r.source_id)
                    THEN 'unknown_source'
                WHEN EXISTS (
                    FROM dimension_entries e
                    WHERE e.dimension = r.dimension AND e.name = r.name
                        AND (e.dimension = 'agent' OR e.source_id = r.source_id AND e.active_flag = 1)
                ) THEN 'duplicate' END AS fault
    FROM dimension_requests r
), judged AS (
    SELECT *, coalesce(fault, CASE row_number() OVER (
               PARTITION BY fault, dimension, name, if(is_agent, 0, source_id) ORDER BY request_id
           ) WHEN 1 THEN 'added' ELSE 'duplicate' END) AS outcome
    FROM checked
)
SELECT *, CASE WHEN outcome = 'added' THEN
           (SELECT coalesce(max(id), 0) FROM dimension_entries e WHERE e.dimension = j.dimension)
           + row_number() OVER (PARTITION BY dimension, outcome ORDER BY request_id) END AS new_id
FROM judged j
