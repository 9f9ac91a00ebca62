-- The id that each name of a source resolves to.
SELECT source_id, dimension, name, max(id) AS id
FROM dimension_entries
WHERE active_flag = 1
GROUP BY ALL
