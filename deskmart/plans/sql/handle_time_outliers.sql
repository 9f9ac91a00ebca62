WITH quartiles AS (
    SELECT source_id, support_area_id, list_sort(list(handle_time::BIGINT)) AS times,
           times[ceil(0.25 * count(*))::BIGINT] AS q1, times[ceil(0.75 * count(*))::BIGINT] AS q3
    FROM interactions
    WHERE handle_time > 0
    GROUP BY source_id, support_area_id
    HAVING count(*) >= 20
)
SELECT mart_id, m.source_id, m.support_area_id, agent_id, handle_time,
       q3 + 3 * (q3 - q1) AS upper_fence
FROM interactions m
JOIN quartiles q
    ON q.source_id = m.source_id AND q.support_area_id IS NOT DISTINCT FROM m.support_area_id
WHERE handle_time > upper_fence
