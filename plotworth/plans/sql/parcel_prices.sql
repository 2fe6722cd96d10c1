WITH above AS (
    SELECT fid, v.*
    FROM parcel_cells c
        JOIN cell_ancestry USING (res, q, r)
        JOIN surface_values v ON v.res = ancestor_res AND v.q = ancestor_q AND v.r = ancestor_r
    WHERE c.res = 8
)
SELECT fid, parcel_id,
    arg_max(price_m2, res) FILTER (property_type = 'Maison') AS price_maison,
    max(res) FILTER (property_type = 'Maison') AS res_maison,
    arg_max(price_m2, res) FILTER (property_type = 'Appartement') AS price_appartement,
    max(res) FILTER (property_type = 'Appartement') AS res_appartement
FROM parcel_rows LEFT JOIN above USING (fid)
GROUP BY 1, 2
