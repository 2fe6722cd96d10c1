SELECT t.place_id, t.name, t.population, count(price_m2) AS n_sales, median(price_m2) AS price_all,
    median(house) AS price_maison, median(flat) AS price_appartement
FROM inland_towns t LEFT JOIN zone_sales s ON s.place_id = t.place_id AND is_recent
GROUP BY 1, 2, 3
