WITH weeks AS (
    SELECT source_id, date_trunc('week', start_date)::DATE AS week_start, count(*) AS versions,
           count(*) FILTER (lag < 0) AS future_rows, count(*) FILTER (lag > 86400) AS late_rows,
           list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (SELECT *, epoch(start_date - interaction_date) AS lag FROM interaction_mart)
    WHERE interaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (lags),
       lags[ceil(0.5 * len(lags))::BIGINT] AS median_lag,
       lags[ceil(0.95 * len(lags))::BIGINT] AS p95_lag
FROM weeks
