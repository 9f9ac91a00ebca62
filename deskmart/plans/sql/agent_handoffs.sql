SELECT earlier.agent_id AS from_agent_id, agent_id AS to_agent_id, count(*) AS handoffs,
       count(DISTINCT (source_id, source_system_identifier)) AS tickets,
       count(*) FILTER (query_status = 'RESOLVED') / count(*) AS resolved_share
FROM ticket_versions
WHERE earlier.agent_id != agent_id
GROUP BY ALL
