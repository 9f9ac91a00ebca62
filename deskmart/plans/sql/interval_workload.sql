SELECT source_id, slot_start, count(*) AS contacts,
       count(*) FILTER (starts >= slot_start) AS started, count(DISTINCT agent_id) AS agents,
       sum(epoch(least(ends, slot_start + INTERVAL 30 MINUTES) - greatest(starts, slot_start)))
           AS handle_seconds
FROM (SELECT *,
             unnest(range(time_bucket(INTERVAL 30 MINUTES, starts), ends, INTERVAL 30 MINUTES))
                 AS slot_start
      FROM timed_contacts)
GROUP BY ALL
