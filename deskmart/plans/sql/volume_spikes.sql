WITH days AS (
    SELECT source_id, support_area_id, contact_day, count(*) AS contacts
    FROM interactions
    WHERE interaction_date IS NOT NULL AND support_area_id IS NOT NULL
    GROUP BY ALL
)
SELECT source_id, support_area_id, d.contact_day, d.contacts AS interactions,
       count(*) AS baseline_days, avg(b.contacts) AS baseline_mean,
       d.contacts / baseline_mean AS spike_factor
FROM days d
JOIN days b USING (source_id, support_area_id)
WHERE d.contact_day - b.contact_day BETWEEN 1 AND 28
GROUP BY source_id, support_area_id, d.contact_day, d.contacts
HAVING count(*) >= 7 AND d.contacts * count(*) >= 3 * sum(b.contacts)
