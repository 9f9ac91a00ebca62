WITH moments AS (
    SELECT source_id, starts AS instant, 1 AS step FROM timed_contacts
    UNION ALL
    SELECT source_id, ends, -1 FROM timed_contacts
), at_starts AS (
    SELECT *, sum(step) OVER (PARTITION BY source_id ORDER BY instant) AS in_progress
    FROM moments
    QUALIFY step = 1
)
SELECT source_id, instant::DATE AS contact_day, count(*) AS interactions, max(in_progress) AS peak,
       first(instant ORDER BY in_progress DESC, instant) AS peak_at
FROM at_starts
GROUP BY ALL
