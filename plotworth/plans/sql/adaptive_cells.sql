WITH members AS (
    SELECT record_id, fid, price_m2, ancestor_res, ancestor_q, ancestor_r,
        count(*) OVER (PARTITION BY ancestor_res, ancestor_q, ancestor_r) AS size
    FROM located_sales JOIN parcel_cells USING (fid) JOIN cell_ancestry USING (res, q, r)
    WHERE res = 8
),
homes AS (
    SELECT * FROM members
    WHERE size <= 200 OR ancestor_res = 8
    QUALIFY row_number() OVER (PARTITION BY record_id, fid ORDER BY ancestor_res) = 1
)
SELECT ancestor_res AS res, ancestor_q AS q, ancestor_r AS r, count(*) AS n_sales, median(price_m2) AS median_price_m2
FROM homes
GROUP BY 1, 2, 3
