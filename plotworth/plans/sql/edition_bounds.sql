SELECT edition, res AS ancestor_res, q AS ancestor_q, r AS ancestor_r, count(*) AS n_sales,
    round(percentile_cont(0.05) WITHIN GROUP (ORDER BY price_m2), 6) AS p5,
    round(percentile_cont(0.95) WITHIN GROUP (ORDER BY price_m2), 6) AS p95
FROM (SELECT *, unnest(editions) AS edition FROM sale_cells)
GROUP BY 1, 2, 3, 4
