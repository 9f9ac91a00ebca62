SELECT source_id, earlier.query_status AS from_status, query_status AS to_status,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY source_id, from_status) AS share,
       avg(epoch(start_date - earlier.start_date)) AS avg_wait_seconds
FROM ticket_versions
WHERE version_no > 1
GROUP BY source_id, from_status, to_status
