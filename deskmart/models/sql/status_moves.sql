-- The move that each unresolved version makes, with the first area of its ticket.
SELECT source_id, first(support_area_id) OVER ticket AS area, query_status AS status,
       lead(query_status) OVER ticket AS next_status, replaced_at IS NOT NULL AS goes_on
FROM ticket_versions
WINDOW ticket AS (PARTITION BY source_id, source_system_identifier ORDER BY version_no)
QUALIFY status IS DISTINCT FROM 'RESOLVED'
