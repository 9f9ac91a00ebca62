-- Every line of every ticket file, with its fields and why it is no record.
SELECT *,
       try_cast(regexp_extract(file_name, '(?s)^([0-9]+)_ORV&TEL_Data_.*\.csv$', 1) AS BIGINT)
           AS serial,
       [nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^"|]*)\|', 1)] AS fields,
       try_cast(regexp_extract(fields[1], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS ticket_number,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN line = '' THEN 'blank'
            WHEN NOT regexp_full_match(line || '|', '(("([^"]|"")*"|[^"|]*)\|)+') THEN 'bad_quoting'
            WHEN len(fields) > 13 THEN 'too_many_fields'
            WHEN ticket_number IS NULL THEN 'bad_ticket_number' END AS fault
FROM ticket_lines
WHERE serial IS NOT NULL
