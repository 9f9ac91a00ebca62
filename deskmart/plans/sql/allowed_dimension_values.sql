SELECT source_id, dimension, name AS allowed_value, id AS lookup_id
FROM active_names
JOIN feed_sources USING (source_id)
WHERE upper(source_name) IN ('ORV&TEL', 'KARTUMO', 'FAREWISP')
