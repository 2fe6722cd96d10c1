-- The cities and towns strictly inside the mainland; `is_top` marks the ten largest cities.
WITH border AS (
    SELECT x, y, lead(x) OVER ring AS x1, lead(y) OVER ring AS y1
    FROM outline_vertices
    WHERE source = 'mainland'
    WINDOW ring AS (PARTITION BY polygon_no, ring_no ORDER BY point_no)
),
candidates AS (
    SELECT id AS place_id, names['primary'] AS name, population, class,
        (st_asgeojson(st_geomfromwkb(geometry))::JSON ->> 'coordinates')::DOUBLE[] AS xy, xy[1] AS lon, xy[2] AS lat
    FROM places
    WHERE (country, subtype) = ('FR', 'locality') AND class IN ('city', 'town')
        AND bbox.xmin <= (SELECT max(x) FROM border) AND bbox.xmax >= (SELECT min(x) FROM border)
        AND bbox.ymin <= (SELECT max(y) FROM border) AND bbox.ymax >= (SELECT min(y) FROM border)
),
sides AS (
    SELECT *, (x1 - x) * (lat - y) - (y1 - y) * (lon - x) AS side
    FROM candidates JOIN border ON lat BETWEEN least(y, y1) AND greatest(y, y1)
    WHERE x1 IS NOT NULL
)
SELECT place_id, name, population, lon, lat,
    class = 'city' AND row_number() OVER (
        PARTITION BY class ORDER BY population DESC NULLS LAST, name NULLS LAST, place_id
    ) <= 10 AS is_top
FROM sides
GROUP BY place_id, name, population, class, lon, lat
HAVING count_if((y > lat) != (y1 > lat) AND side * (y1 - y) > 0) % 2 = 1
    AND NOT bool_or(side = 0 AND lon BETWEEN least(x, x1) AND greatest(x, x1))
