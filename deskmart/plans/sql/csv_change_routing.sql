SELECT source_system_identifier, source_hash_key, historic_mart_id, historic_hash_key, router_group
FROM routed_batches
WHERE feed = 'ticket_lines'
