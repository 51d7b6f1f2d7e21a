SELECT * EXCLUDE (check_id) FROM last_results
