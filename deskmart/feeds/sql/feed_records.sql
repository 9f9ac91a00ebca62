-- The records of all feeds in one list.
SELECT 'ORV&TEL' AS source_name, 'ticket_lines' AS feed, * FROM csv_records
UNION ALL BY NAME
SELECT 'KARTUMO' AS source_name, 'interaction_docs' AS feed, * FROM json_records
UNION ALL BY NAME
SELECT 'FAREWISP' AS source_name, * FROM xml_values
