-- The messages of the topic and of the archive, with their tags' texts and why they are no record.
-- Patterns stand in for a parser, so this holds for documents whose root has only flat children.
WITH payloads AS (
    SELECT 'stream_messages' AS feed, msg_offset, received_at, payload FROM stream_messages
    UNION ALL
    SELECT 'stream_archive', archive_id, NULL, streaming_data FROM stream_archive
), elements AS MATERIALIZED (
    SELECT *,
           '<(\w+) ?/>|<(\w+)>((?:[^<&]|&(?:amp|lt|gt|apos|quot|#\d+|#x[0-9a-fA-F]+);'
               || '|<!\[CDATA\[[^\]]*\]\]>)*)</\w+>' AS child,
           regexp_full_match(
               payload, '(<\?xml [^?]*\?>)?\s*<RECORD>(\s|' || child || ')*</RECORD>\s*'
           ) AS well_formed,
           regexp_extract_all(payload, child) AS children
    FROM payloads
), written AS MATERIALIZED (
    SELECT * EXCLUDE (child, children),
           [regexp_extract(children[list_position(
                [regexp_extract(element, '\w+') FOR element IN children], tag)], '(?s)>(.*)</', 1)
            FOR tag IN [
               'SUPPORT_IDENTIFIER', 'CONTACT_REGARDING', 'AGENT_CODE', 'DATE_OF_INTERACTION',
               'STATUS_OF_INTERACTION', 'TYPE_OF_INTERACTION', 'CUSTOMER_TYPE', 'CONTACT_DURATION',
               'AFTER_CONTACT_WORK_TIME', 'INCIDENT_STATUS', 'FIRST_CONTACT_SOLVE',
               'TYPE_OF_RESOLUTION', 'SUPPORT_RATING', 'SERIAL_NUMBER', 'TIME_STAMP']] AS markup
    FROM elements
), resolved AS MATERIALIZED (
    SELECT * EXCLUDE (markup),
           [CASE WHEN content IS NOT NULL THEN coalesce(array_to_string([
                CASE WHEN piece LIKE '<![CDATA[%' THEN piece[10:-4]
                     WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::INTEGER)
                     WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INTEGER)
                     WHEN piece = '&amp;' THEN '&'
                     WHEN piece = '&lt;' THEN '<'
                     WHEN piece = '&gt;' THEN '>'
                     WHEN piece = '&quot;' THEN '"'
                     WHEN piece = '&apos;' THEN ''''
                     ELSE piece END
                FOR piece IN regexp_extract_all(content, '<!\[CDATA\[[^\]]*\]\]>|&[^;]*;|[^<&]+')
            ], ''), '') END FOR content IN markup] AS texts
    FROM written
)
SELECT feed, msg_offset, received_at, payload,
       [nullif(text, '') FOR text IN texts[1:13]] AS fields,
       nullif(texts[15], '') AS time_stamp,
       [CASE WHEN text = '' THEN 0
             ELSE try_cast(regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) END
        FOR text IN [texts[14], texts[1]]] AS ids,
       ids[1] AS serial,
       ids[2] AS ticket_number,
       CASE WHEN payload IS NULL THEN 'null_payload'
            WHEN NOT well_formed THEN 'malformed_xml'
            WHEN texts[1] IS NULL OR texts[14] IS NULL THEN 'missing_id'
            WHEN serial IS NULL OR ticket_number IS NULL THEN 'bad_id' END AS fault
FROM resolved
