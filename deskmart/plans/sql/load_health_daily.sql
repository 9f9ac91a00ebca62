WITH loads AS (
    SELECT *, load_status = 'SUCCESS' AS succeeded,
           CASE WHEN regexp_full_match(load_duration, '[0-9]+(\.[0-9]+)? seconds')
                THEN split_part(load_duration, ' ', 1)::DOUBLE END AS seconds
    FROM data_loads
)
SELECT load_start_date::DATE AS load_day, count(*) AS loads,
       count(*) FILTER (NOT succeeded) AS unfinished,
       coalesce(sum(upsert_count) FILTER (succeeded), 0) AS upserts,
       coalesce(sum(duplicate_count) FILTER (succeeded), 0) AS duplicates,
       coalesce(sum(valid_count) FILTER (succeeded), 0) AS valid_rows,
       valid_rows / nullif(upserts, 0) AS valid_share,
       avg(seconds) FILTER (succeeded) AS avg_seconds,
       max(seconds) FILTER (succeeded) AS max_seconds
FROM loads
GROUP BY load_day
