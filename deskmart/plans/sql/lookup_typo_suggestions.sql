-- DuckDB counts edits in bytes, so each pair of names is first respelt in one-byte letters.
WITH pairs AS (
    SELECT source_id, dimension, sent_value, id, name,
           upper(trim(sent_value, ' ')) AS sent, upper(trim(name, ' ')) AS known
    FROM unmatched_lookup_values
    JOIN dimension_entries USING (source_id, dimension)
    WHERE active_flag = 1 AND abs(length(sent) - length(known)) <= 1
), nearest AS (
    SELECT *,
           [array_to_string([chr(strpos(sent || known, letter)::INTEGER)
                             FOR letter IN regexp_extract_all(word, '(?s).')], '')
            FOR word IN [sent, known]] AS respelt,
           levenshtein(respelt[1], respelt[2]) AS distance
    FROM pairs
    WHERE distance <= 1
    QUALIFY distance = min(distance) OVER (PARTITION BY source_id, dimension, sent_value)
)
SELECT source_id, dimension, sent_value, max(id) AS suggested_id,
       arg_max(name, id) AS suggested_value, min(distance) AS distance, count(id) AS candidates
FROM unmatched_lookup_values
LEFT JOIN nearest USING (source_id, dimension, sent_value)
GROUP BY ALL
