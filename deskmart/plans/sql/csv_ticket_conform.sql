SELECT * EXCLUDE (feed, historic_mart_id, historic_hash_key, router_group)
FROM routed_batches
WHERE feed = 'ticket_lines'
