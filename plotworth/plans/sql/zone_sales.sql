-- A parcel is in a zone if none of its vertices lies beyond any of the zone's 32 sides.
WITH members AS (
    SELECT place_id, name, population, is_top, v.fid
    FROM lambert_points town JOIN outline_vertices v ON place_id IS NOT NULL AND source = 'parcel'
    GROUP BY 1, 2, 3, 4, 5
    HAVING bool_and(CASE WHEN abs(v.x - town.x) + abs(v.y - town.y) > 10000 THEN false ELSE list_max(list_transform(
        range(1, 64, 2), lambda k: (v.x - town.x) * cos(k * pi() / 32) + (v.y - town.y) * sin(k * pi() / 32)
    )) <= 5000 * cos(pi() / 32) END)
)
SELECT members.*, record_id, transaction_date, price_m2, DATE '2026-01-01' - transaction_date < 365 AS is_recent,
    if(property_type = 'Maison', price_m2, NULL) AS house, if(property_type = 'Appartement', price_m2, NULL) AS flat
FROM members JOIN parcel_rows USING (fid) JOIN clean_sales USING (parcel_id)
