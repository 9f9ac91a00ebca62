WITH pointers AS (
    SELECT mart_id, source_id,
           unnest(['source_id', 'agent_id', 'support_area_id', 'customer_type_id', 'data_load_id'])
               AS column_name,
           unnest([source_id, agent_id, support_area_id, customer_type_id, data_load_id]) AS id
    FROM interaction_mart
), parents(column_name, id, owner) AS (
    SELECT dimension || '_id', id, source_id FROM dimension_entries
    UNION ALL SELECT 'source_id', source_id, NULL FROM feed_sources
    UNION ALL SELECT 'data_load_id', data_load_id, NULL FROM data_loads
)
SELECT mart_id, column_name, id AS referenced_id,
       CASE WHEN parents.id IS NULL THEN 'missing' ELSE 'other_source' END AS problem
FROM pointers
LEFT JOIN parents USING (column_name, id)
WHERE pointers.id IS NOT NULL AND (parents.id IS NULL OR owner != source_id)
