-- Each located sale per resolution against the bounds of every edition; survivors have no reason.
SELECT *, edition IN editions AS in_edition,
    CASE WHEN p5 IS NULL THEN 'no_bounds' WHEN price_m2 < p5 THEN 'low' WHEN price_m2 > p95 THEN 'high' END AS reason
FROM (
    SELECT *, unnest(['all', 'before_newest_release', 'released_before_2025', 'sold_before_2025']) AS edition
    FROM sale_cells
) LEFT JOIN edition_bounds USING (edition, ancestor_res, ancestor_q, ancestor_r)
