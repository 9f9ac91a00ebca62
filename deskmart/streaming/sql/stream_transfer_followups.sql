SELECT t.msg_offset, t.ticket_number AS support_identifier, t.received_at,
       first(f.msg_offset ORDER BY f.received_at, f.msg_offset) AS followup_offset,
       epoch(min(f.received_at) - t.received_at) AS wait_seconds
FROM xml_records t
LEFT JOIN xml_records f
    ON f.ticket_number = t.ticket_number AND f.serial > t.serial AND f.serial != 0
    AND f.received_at > t.received_at AND f.received_at <= t.received_at + INTERVAL 24 HOURS
WHERE t.serial != 0 AND t.ticket_number != 0 AND t.fields[5] = 'TRANSFERRED'
GROUP BY t.msg_offset, t.ticket_number, t.received_at
