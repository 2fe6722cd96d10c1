-- The points of the towns and of the parcels in EPSG:2154.
WITH points AS (SELECT * FROM inland_towns UNION ALL BY NAME SELECT * FROM parcel_points),
polar AS (
    SELECT *, radians(lat) AS phi, cone * radians(lon - 3) AS angle,
        radius * (tan(pi() / 4 - phi / 2) * ((1 + e * sin(phi)) / (1 - e * sin(phi))) ** (e / 2)) ** cone AS rho
    FROM points JOIN lambert_constants ON lon IS NOT NULL
)
SELECT place_id, name, population, is_top, fid, 700000 + rho * sin(angle) AS x, pole - rho * cos(angle) AS y FROM polar
