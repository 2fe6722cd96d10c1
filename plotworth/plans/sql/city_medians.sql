SELECT name, population, median(price_m2) AS price_all, median(house) AS price_maison, median(flat) AS price_appartement
FROM zone_sales
WHERE is_top AND is_recent
GROUP BY 1, 2
ORDER BY 2 DESC NULLS LAST
