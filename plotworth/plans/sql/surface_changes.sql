SELECT res, q, r, property_type,
    CASE
        WHEN was.tx_count IS NULL THEN 'insert'
        WHEN now.tx_count IS NULL THEN 'delete'
        WHEN was.tx_count != now.tx_count OR abs(was.price_m2 - now.price_m2) > 0.001 THEN 'update'
        ELSE 'keep'
    END AS action,
    was.price_m2 AS old_price_m2, was.tx_count AS old_tx_count, now.price_m2, now.tx_count
FROM (SELECT * FROM edition_values WHERE edition = 'before_newest_release') was
    FULL JOIN surface_values now USING (res, q, r, property_type)
