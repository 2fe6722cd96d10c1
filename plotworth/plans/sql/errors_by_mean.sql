SELECT * EXCLUDE (rate_per_100k) FROM prediction_errors WHERE rate_per_100k = 95
