SELECT * EXCLUDE (mean_kind, n_test) FROM prediction_errors WHERE mean_kind = 'geometric' AND n_predicted > 0
