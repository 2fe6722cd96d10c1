-- Each located sale per resolution, with the cell that judges it and the editions that it is part of.
SELECT s.*, release_date, res, q, r, ancestor_res, ancestor_q, ancestor_r,
    list_filter([
        'all',
        if(release_date < (SELECT max(release_date) FROM sale_records), 'before_newest_release', NULL),
        if(release_date < DATE '2025-01-01', 'released_before_2025', NULL),
        if(transaction_date < DATE '2025-01-01', 'sold_before_2025', NULL)
    ], lambda edition: edition IS NOT NULL) AS editions
FROM located_sales s
    JOIN sale_records USING (record_id)
    JOIN parcel_cells USING (fid)
    JOIN cell_ancestry USING (res, q, r)
WHERE ancestor_res = if(res > 4, res - 2, 2)
