-- Overlapping contacts are first merged into busy spells, and these into sessions.
WITH reached AS (
    SELECT *,
           max(ends) OVER (PARTITION BY agent_id ORDER BY starts, mart_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM timed_contacts
    WHERE agent_id IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (starts > reach) OVER agent AS spell,
           count(*) FILTER (starts > reach + INTERVAL 30 MINUTES) OVER agent AS session
    FROM reached
    WINDOW agent AS (PARTITION BY agent_id ORDER BY starts, mart_id)
), spells AS (
    SELECT agent_id, session, min(starts) AS starts, max(ends) AS ends, count(*) AS contacts
    FROM numbered
    GROUP BY agent_id, session, spell
)
SELECT agent_id, min(starts) AS session_start, max(ends) AS session_end,
       sum(contacts) AS interactions, sum(epoch(ends - starts)) AS busy_seconds,
       busy_seconds / epoch(session_end - session_start) AS occupancy
FROM spells
GROUP BY agent_id, session
