WITH records AS (
    SELECT msg_offset, epoch(received_at - sent_at) AS delay,
           serial <= max(serial) OVER (
               ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS behind
    FROM xml_records
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       count(*) - count(records.msg_offset) AS unreadable, count(*) FILTER (behind) AS out_of_order,
       count(*) FILTER (delay > 600) AS delayed, max(delay) AS max_delay_seconds
FROM stream_messages
LEFT JOIN records USING (msg_offset)
GROUP BY ALL
