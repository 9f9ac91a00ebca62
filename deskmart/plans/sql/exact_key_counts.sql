-- The true numbers behind the estimates of frequent keys.
SELECT kind, key_value, count(*) AS records, (SELECT count(*) FROM csv_records) AS total
FROM (SELECT ticket_number::VARCHAR AS ticket, fields[3] AS agent FROM csv_records)
UNPIVOT (key_value FOR kind IN (ticket, agent))
GROUP BY kind, key_value
