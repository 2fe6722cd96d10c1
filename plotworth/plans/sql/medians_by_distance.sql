WITH distances AS (
    SELECT city.place_id, city.name, parcel.fid, sqrt((city.x - parcel.x) ** 2 + (city.y - parcel.y) ** 2) AS metres
    FROM lambert_points city JOIN lambert_points parcel ON city.is_top AND parcel.fid IS NOT NULL
)
SELECT place_id, name, floor(metres / 1000)::INT AS ring_km, property_type, count(*) AS n_sales,
    median(price_m2) AS median_price_m2
FROM distances JOIN located_sales USING (fid)
WHERE metres < 10000 AND DATE '2026-01-01' - transaction_date < 365
GROUP BY 1, 2, 3, 4
