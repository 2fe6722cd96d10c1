SELECT record_id, fid, res, price_m2, p5, p95, reason FROM judged_sales WHERE edition = 'all' AND reason IS NOT NULL
