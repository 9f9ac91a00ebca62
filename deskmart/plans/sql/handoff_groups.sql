WITH RECURSIVE partners AS (
    SELECT from_agent_id AS agent_id, to_agent_id AS partner FROM agent_handoffs
    INTERSECT
    SELECT to_agent_id, from_agent_id FROM agent_handoffs
), reachable(agent_id, origin) AS (
    SELECT DISTINCT agent_id, agent_id FROM interaction_mart WHERE agent_id IS NOT NULL
    UNION
    SELECT partner, origin FROM reachable JOIN partners USING (agent_id) WHERE origin < partner
)
SELECT agent_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM partners p WHERE p.agent_id = r.agent_id) AS partners
FROM reachable r
GROUP BY agent_id
