WITH months AS (SELECT (DATE '2022-01-01' + to_months(step::INT))::DATE AS as_of FROM range(49) AS steps (step))
SELECT place_id, name, as_of, count(*) AS n_sales, median(price_m2) AS price_all, median(house) AS price_maison,
    median(flat) AS price_appartement
FROM zone_sales JOIN months ON as_of - transaction_date BETWEEN 0 AND 364
WHERE is_top
GROUP BY 1, 2, 3
