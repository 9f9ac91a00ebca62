WITH timed AS (
    SELECT *,
           [CASE WHEN s >= 0 THEN printf('%d:%02d:%02d', s // 3600, s // 60 % 60, s % 60) END
            FOR s IN [handle_time, work_time]] AS clocks
    FROM named_interactions
)
SELECT mart_id,
       '<RECORD>' || array_to_string([
           coalesce(
               '<' || tag.key || '>' || replace(replace(replace(nullif(tag.value, ''),
                   '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</' || tag.key || '>',
               '<' || tag.key || ' />')
           FOR tag IN map_entries(MAP {
               'SERIAL_NUMBER': mart_id::VARCHAR,
               'SUPPORT_IDENTIFIER': ticket,
               'CONTACT_REGARDING': support_area_name,
               'AGENT_CODE': pseudo_code,
               'DATE_OF_INTERACTION': strftime(interaction_date, '%Y%m%d%H%M%S'),
               'STATUS_OF_INTERACTION': CASE interaction_status
                   WHEN 'COMPLETED' THEN 'INTERACTION COMPLETED'
                   WHEN 'DROPPED' THEN 'CUSTOMER DROPPED' ELSE interaction_status END,
               'TYPE_OF_INTERACTION': interaction_type,
               'CUSTOMER_TYPE': customer_type_name,
               'CONTACT_DURATION': clocks[1],
               'AFTER_CONTACT_WORK_TIME': clocks[2],
               'INCIDENT_STATUS': query_status,
               'FIRST_CONTACT_SOLVE':
                   CASE first_contact_resolution WHEN 1 THEN 'TRUE' WHEN 0 THEN 'FALSE' END,
               'TYPE_OF_RESOLUTION': solution_type,
               'SUPPORT_RATING': customer_rating::VARCHAR,
               'TIME_STAMP': strftime(start_date, '%Y/%m/%d %H:%M:%S')
           })], '') || '</RECORD>' AS payload
FROM timed
