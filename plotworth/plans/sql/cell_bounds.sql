SELECT ancestor_res AS res, ancestor_q AS q, ancestor_r AS r, n_sales, p5, p95
FROM edition_bounds
WHERE edition = 'all'
