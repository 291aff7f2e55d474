SELECT * FROM {latest_fact}
