-- The records of ticket files, with their numbers read and their hash.
SELECT * EXCLUDE (line, fault),
       [try_cast(regexp_extract(field, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER)
        FOR field IN fields] AS numbers,
       CASE WHEN regexp_full_match(fields[4], '[0-9]{14}') AND fields[4][5:8] != '0000'
            THEN try_strptime(fields[4], '%m%d%Y%H%M%S') END AS interaction_date,
       fields[5] AS interaction_status,
       numbers[8] AS handle_time,
       numbers[9] AS work_time,
       numbers[11] AS first_contact_resolution,
       list_position(['WORST', 'BAD', 'NEUTRAL', 'GOOD', 'BEST'], fields[13]) AS customer_rating,
       [ticket_number::VARCHAR, fields[2], fields[3], fields[4], fields[5], fields[6], fields[7],
        handle_time::VARCHAR, work_time::VARCHAR, fields[10], first_contact_resolution::VARCHAR,
        fields[12], CASE WHEN customer_rating IS NOT NULL THEN fields[13] END] AS hashed
FROM csv_lines
WHERE fault IS NULL
