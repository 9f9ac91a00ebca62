-- The records of the document log, repeated rows once.
WITH texts AS (
    SELECT DISTINCT write_seq,
           json_extract_string(CASE WHEN json_valid(doc) THEN doc END, [
               'INTERACTION_ID', 'SUPPORT_CATEGORY', 'AGENT_PSEUDO_NAME', 'CONTACT_DATE',
               'INTERACTION_STATUS', 'INTERACTION_TYPE', 'TYPE_OF_CUSTOMER', 'INTERACTION_DURATION',
               'TOTAL_TIME', 'STATUS_OF_CUSTOMER_INCIDENT', 'RESOLVED_IN_FIRST_CONTACT',
               'SOLUTION_TYPE', 'RATING', 'serial_number']) AS texts
    FROM interaction_docs
), typed AS MATERIALIZED (
    SELECT write_seq,
           [nullif(text, '') FOR text IN texts[1:13]] AS fields,
           [try_cast(regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) FOR text IN texts]
               AS numbers
    FROM texts
)
SELECT write_seq, fields,
       numbers[14] AS serial,
       numbers[1] AS ticket_number,
       CASE WHEN regexp_full_match(fields[4], '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
             AND fields[4][7:10] != '0000'
            THEN try_strptime(fields[4], '%d/%m/%Y %H:%M:%S') END AS interaction_date,
       fields[5] AS interaction_status,
       try_cast(numbers[8] AS INTEGER) AS handle_time,
       try_cast(try_cast(numbers[9] AS INTEGER)::BIGINT - handle_time AS INTEGER) AS work_time,
       CASE fields[11] WHEN 'YES' THEN 1 WHEN 'NO' THEN 0 END AS first_contact_resolution,
       CASE WHEN numbers[13] BETWEEN 1 AND 10 THEN ceil(numbers[13] / 2)::INTEGER END
           AS customer_rating,
       [ticket_number::VARCHAR] || fields[2:13] AS hashed
FROM typed
WHERE serial IS NOT NULL AND ticket_number IS NOT NULL
