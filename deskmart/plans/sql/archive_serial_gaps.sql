SELECT lag(serial) OVER (ORDER BY serial) + 1 AS gap_start,
       serial - 1 AS gap_end,
       serial - gap_start AS missing
FROM (SELECT serial FROM xml_records UNION SELECT archive_id FROM stream_archive)
WHERE serial > 0
QUALIFY missing > 0
