SELECT file_name, serial AS file_number,
       row_number() OVER merged AS load_order,
       count(*) FILTER (line_no != 1) AS data_lines,
       sum(data_lines) OVER merged - data_lines AS lines_before
FROM csv_lines
WHERE serial > (SELECT source_cursor FROM active_sources WHERE source_name = 'ORV&TEL')
GROUP BY file_name, serial
WINDOW merged AS (ORDER BY serial, file_name)
