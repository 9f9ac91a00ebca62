WITH valid AS (
    SELECT file_name, line_no, true AS is_valid
    FROM conformed_records
    WHERE conformed.is_valid_data = 1
)
SELECT file_name,
       bool_or(line_no = 1 AND regexp_full_match(line || '|', '(("\w+"|\w+)\|)+') AND fields = [
           'TICKET_IDENTIFIER', 'SUPPORT_CATEGORY', 'AGENT_NAME', 'DATE_OF_CALL', 'CALL_STATUS',
           'CALL_TYPE', 'TYPE_OF_CUSTOMER', 'DURATION', 'WORK_TIME', 'TICKET_STATUS',
           'RESOLVED_IN_FIRST_CONTACT', 'RESOLUTION_CATEGORY', 'RATING']) AS header_ok,
       count(*) FILTER (line_no != 1) AS data_lines,
       count(*) FILTER (fault IS NULL) AS records,
       count(DISTINCT ticket_number) FILTER (fault IS NULL) AS tickets,
       count(is_valid) AS valid_records,
       valid_records / nullif(data_lines, 0) AS valid_share
FROM csv_lines
LEFT JOIN valid USING (file_name, line_no)
WHERE 'ORV&TEL' IN (SELECT source_name FROM active_sources)
GROUP BY file_name
