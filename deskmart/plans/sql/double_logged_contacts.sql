WITH marked AS (
    SELECT *,
           (interaction_date - lag(interaction_date) OVER contact <= INTERVAL 60 SECONDS)
               IS NOT TRUE AS opens
    FROM interactions
    WHERE agent_id IS NOT NULL AND interaction_date IS NOT NULL AND handle_time IS NOT NULL
    WINDOW contact AS (PARTITION BY source_id, agent_id, handle_time, support_area_id
                       ORDER BY interaction_date, mart_id)
), chained AS (
    SELECT *,
           count_if(opens) OVER (ORDER BY source_id, agent_id, handle_time, support_area_id,
                                          interaction_date, mart_id) AS chain
    FROM marked
)
SELECT mart_id, source_id, source_system_identifier,
       min(mart_id) OVER (PARTITION BY chain) AS group_id,
       count(DISTINCT source_system_identifier) OVER (PARTITION BY chain) AS tickets
FROM chained
QUALIFY tickets > 1
