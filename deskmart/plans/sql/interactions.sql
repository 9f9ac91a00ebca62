-- The active versions, with the calendar and the measures that reports use.
SELECT *,
       interaction_date::DATE AS contact_day,
       date_trunc('month', interaction_date)::DATE AS month,
       (first_contact_resolution = 1)::INTEGER AS solved_at_once,
       (interaction_status = 'DROPPED')::INTEGER AS dropped
FROM interaction_mart
WHERE active_flag = 1
