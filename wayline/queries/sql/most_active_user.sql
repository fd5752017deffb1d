SELECT user_id, out_degree FROM {degrees} ORDER BY out_degree DESC, user_id LIMIT 1
