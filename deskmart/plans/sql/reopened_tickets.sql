SELECT mart_id, source_id, source_system_identifier,
       row_number() OVER (PARTITION BY source_id, source_system_identifier ORDER BY version_no)
           AS reopening_no,
       query_status AS new_status, earlier.agent_id AS resolved_by,
       epoch(start_date - earlier.start_date) AS seconds_resolved
FROM ticket_versions
WHERE earlier.query_status = 'RESOLVED' AND query_status != 'RESOLVED'
