SELECT file_name, serial AS file_number, count(*) FILTER (line_no != 1) AS data_lines,
       max(uploaded_at) AS complete_at,
       min(max(uploaded_at)) OVER (ORDER BY serial DESC) AS overtaken_at
FROM csv_lines
GROUP BY file_name, serial
QUALIFY overtaken_at < complete_at
