SELECT source_id, support_area_id, driver, count(*) AS pairs,
       CASE WHEN min(value) < max(value) AND min(customer_rating) < max(customer_rating)
            THEN corr(customer_rating, value) END AS correlation,
       CASE WHEN min(value) < max(value) THEN regr_slope(customer_rating, value) END AS slope
FROM interactions UNPIVOT (value FOR driver IN (handle_time, work_time, first_contact_resolution))
WHERE support_area_id IS NOT NULL AND customer_rating IS NOT NULL
GROUP BY ALL
HAVING pairs >= 30
