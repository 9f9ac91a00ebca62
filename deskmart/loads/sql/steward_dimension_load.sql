SELECT request_id, dimension, outcome, new_id FROM decided_requests
