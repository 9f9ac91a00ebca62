WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(doc) THEN doc END AS parsed FROM interaction_docs
)
SELECT write_seq, written_at,
       CASE WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
            WHEN try_cast(regexp_extract(parsed ->> 'serial_number', '^ *([+-]?[0-9]+) *$', 1)
                          AS BIGINT) IS NULL THEN 'bad_serial'
            ELSE 'bad_ticket_number' END AS reason,
       doc
FROM documents
WHERE write_seq NOT IN (SELECT write_seq FROM json_records)
