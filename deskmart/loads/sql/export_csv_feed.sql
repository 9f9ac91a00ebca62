SELECT mart_id, source_id,
       array_to_string(['"' || replace(coalesce(field, ''), '"', '""') || '"' FOR field IN [
           ticket, support_area_name, pseudo_code, strftime(interaction_date, '%m%d%Y%H%M%S'),
           interaction_status, interaction_type, customer_type_name, handle_time::VARCHAR,
           work_time::VARCHAR, query_status, first_contact_resolution::VARCHAR, solution_type,
           CASE WHEN customer_rating > 0
                THEN ['WORST', 'BAD', 'NEUTRAL', 'GOOD', 'BEST'][customer_rating] END
       ]], '|') AS line
FROM named_interactions
