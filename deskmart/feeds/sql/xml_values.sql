-- The records of the topic and of the archive, with their times and numbers read.
SELECT * EXCLUDE (ids, fault),
       CASE WHEN regexp_full_match(fields[4], '[0-9]{8}([0-9]{6})?') AND fields[4][1:4] != '0000'
            THEN try_strptime(rpad(fields[4], 14, '0'), '%Y%m%d%H%M%S') END AS interaction_date,
       CASE fields[5] WHEN 'INTERACTION COMPLETED' THEN 'COMPLETED'
                      WHEN 'CUSTOMER DROPPED' THEN 'DROPPED'
                      ELSE fields[5] END AS interaction_status,
       [CASE WHEN regexp_full_match(field, '\d{1,4}:[0-5]\d:[0-5]\d')
             THEN epoch(field::INTERVAL)::INTEGER END FOR field IN fields] AS durations,
       durations[8] AS handle_time,
       durations[9] AS work_time,
       CASE fields[11] WHEN 'TRUE' THEN 1 WHEN 'FALSE' THEN 0 END AS first_contact_resolution,
       try_cast(regexp_extract(fields[13], '^ *\+?0*([1-5]) *$', 1) AS INTEGER) AS customer_rating,
       CASE WHEN regexp_full_match(time_stamp, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(time_stamp, '%Y/%m/%d %H:%M:%S') END AS sent_at,
       [ticket_number::VARCHAR] || fields[2:13] AS hashed
FROM xml_messages
WHERE fault IS NULL
