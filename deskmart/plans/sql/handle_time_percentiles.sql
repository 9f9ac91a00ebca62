SELECT source_id, support_area_id, interaction_type, len(times) AS interactions,
       times[ceil(0.5 * len(times))::BIGINT] AS p50,
       times[ceil(0.9 * len(times))::BIGINT] AS p90,
       times[ceil(0.99 * len(times))::BIGINT] AS p99,
       times[-1] AS max_handle_time
FROM (SELECT source_id, support_area_id, interaction_type, list_sort(list(handle_time)) AS times
      FROM interactions
      WHERE handle_time > 0
      GROUP BY ALL)
