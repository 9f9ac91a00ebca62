-- The true numbers behind the estimates of distinct tickets and agents.
SELECT d.source_id, load_day, count(*) AS versions_28d,
       count(DISTINCT source_system_identifier) AS tickets_28d,
       count(DISTINCT agent_id) AS agents_28d
FROM (SELECT DISTINCT source_id, start_date::DATE AS load_day FROM interaction_mart) d
JOIN interaction_mart m
    ON m.source_id = d.source_id AND start_date::DATE BETWEEN load_day - 27 AND load_day
GROUP BY ALL
