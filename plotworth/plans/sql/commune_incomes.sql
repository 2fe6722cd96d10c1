SELECT geo AS commune, obs_value AS median_income
FROM income_stats
WHERE (geo_object, unit_measure, age_rf) = ('COM', 'EUR_YR', '_T') AND median_income IS NOT NULL
