WITH volumes AS (
    SELECT source_id, month, support_area_id, count(*) AS contacts
    FROM interactions
    WHERE interaction_date IS NOT NULL AND support_area_id IS NOT NULL
    GROUP BY ALL
)
SELECT v.source_id, v.month, v.support_area_id, support_area_name, v.contacts AS interactions,
       v.contacts / sum(v.contacts) OVER (PARTITION BY v.source_id, v.month) AS share,
       rank() OVER (PARTITION BY v.source_id, v.month ORDER BY v.contacts DESC) AS volume_rank,
       coalesce(p.contacts, 0) AS previous_interactions,
       v.contacts / p.contacts AS growth_factor
FROM volumes v
LEFT JOIN support_areas USING (support_area_id)
LEFT JOIN volumes p
    ON p.source_id = v.source_id AND p.support_area_id = v.support_area_id
    AND p.month + INTERVAL 1 MONTH = v.month
