WITH contacts AS (
    SELECT fields[3] AS agent_code, interaction_date AS begun,
           begun - lag(begun) OVER (PARTITION BY fields[3] ORDER BY begun) AS pause
    FROM xml_records
    WHERE fields[3] IS NOT NULL AND interaction_date IS NOT NULL AND length(fields[4]) = 14
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 30 MINUTES)
               OVER (PARTITION BY agent_code ORDER BY begun) AS session
    FROM contacts
)
SELECT agent_code, min(begun) AS first_contact, max(begun) AS last_contact, count(*) AS messages
FROM numbered
GROUP BY agent_code, session
