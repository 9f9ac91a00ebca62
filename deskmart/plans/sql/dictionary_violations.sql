WITH layouts(source_name, feed, names) AS (
    VALUES ('ORV&TEL', 'ticket_lines', [
               'TICKET_IDENTIFIER', 'SUPPORT_CATEGORY', 'AGENT_NAME', 'DATE_OF_CALL', 'CALL_STATUS',
               'CALL_TYPE', 'TYPE_OF_CUSTOMER', 'DURATION', 'WORK_TIME', 'TICKET_STATUS',
               'RESOLVED_IN_FIRST_CONTACT', 'RESOLUTION_CATEGORY', 'RATING']),
           ('KARTUMO', 'interaction_docs', [
               'INTERACTION_ID', 'SUPPORT_CATEGORY', 'AGENT_PSEUDO_NAME', 'CONTACT_DATE',
               'INTERACTION_STATUS', 'INTERACTION_TYPE', 'TYPE_OF_CUSTOMER', 'INTERACTION_DURATION',
               'TOTAL_TIME', 'STATUS_OF_CUSTOMER_INCIDENT', 'RESOLVED_IN_FIRST_CONTACT',
               'SOLUTION_TYPE', 'RATING']),
           ('FAREWISP', 'stream_messages', [
               'SUPPORT_IDENTIFIER', 'CONTACT_REGARDING', 'AGENT_CODE', 'DATE_OF_INTERACTION',
               'STATUS_OF_INTERACTION', 'TYPE_OF_INTERACTION', 'CUSTOMER_TYPE', 'CONTACT_DURATION',
               'AFTER_CONTACT_WORK_TIME', 'INCIDENT_STATUS', 'FIRST_CONTACT_SOLVE',
               'TYPE_OF_RESOLUTION', 'SUPPORT_RATING'])
), rules AS MATERIALIZED (
    SELECT data_dictionary_id, source_id, field_name, feed,
           list_position(names, field_name) AS position,
           CASE WHEN regexp_full_match(values_allowed || ', ', '("([^"]|"")*", )+')
                THEN [replace(label, '""', '"')
                      FOR label IN regexp_extract_all(values_allowed, '"((?:[^"]|"")*)"', 1)]
           END AS labels,
           try_cast(regexp_extract(values_allowed, '^(\d+) - \d+$', 1) AS HUGEINT) AS low,
           try_cast(regexp_extract(values_allowed, '^\d+ - (\d+)$', 1) AS HUGEINT) AS high,
           try_cast(regexp_extract(values_allowed, '^FROM (\d{4}-\d\d-\d\d)$', 1) AS DATE) AS since
    FROM data_dictionary d
    JOIN feed_sources USING (source_id)
    JOIN layouts USING (source_name)
    WHERE d.active_flag = 1 AND position IS NOT NULL
      AND (labels IS NOT NULL OR low IS NOT NULL OR since IS NOT NULL
           OR values_allowed = 'ABOVE ZERO')
), verdicts AS (
    SELECT data_dictionary_id, source_id, field_name, serial, fields[position] AS sent,
           try_cast(regexp_extract(sent, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS long,
           CASE WHEN position = 1 THEN long ELSE try_cast(long AS INTEGER) END AS number,
           CASE WHEN labels IS NOT NULL THEN list_contains(labels, sent)
                WHEN low IS NOT NULL THEN number BETWEEN low AND high
                WHEN since IS NOT NULL THEN position = 4 AND interaction_date >= since
                WHEN feed = 'stream_messages' THEN durations[position] > 0
                ELSE number > 0 END AS holds
    FROM rules
    LEFT JOIN feed_records USING (feed)
)
SELECT data_dictionary_id, source_id, field_name, count(serial) AS checked,
       count(serial) - count(sent) AS missing, count(sent) FILTER (holds IS NOT TRUE) AS violations
FROM verdicts
GROUP BY ALL
