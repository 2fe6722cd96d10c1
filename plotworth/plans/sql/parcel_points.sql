WITH converted AS (
    SELECT v.*, 3 + degrees(atan2(x - 700000, pole - y) / cone) AS lon,
        (sqrt((x - 700000) ** 2 + (pole - y) ** 2) / radius) ** (1 / cone) AS t,
        degrees(list_reduce(
            range(10)::DOUBLE[],
            lambda phi, step: pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ** (e / 2))
        )) AS lat
    FROM outline_vertices v JOIN lambert_constants ON source = 'parcel'
),
edges AS (
    SELECT fid, polygon_no, lon, lat, lead(lon) OVER ring AS lon1, lead(lat) OVER ring AS lat1,
        (min(lat) OVER polygon + max(lat) OVER polygon) / 2 AS middle
    FROM converted
    WINDOW polygon AS (PARTITION BY fid, polygon_no), ring AS (PARTITION BY fid, polygon_no, ring_no ORDER BY point_no)
),
scans AS (
    SELECT fid, polygon_no, (max(lat) FILTER (lat <= middle) + min(lat) FILTER (lat > middle)) / 2 AS scan
    FROM edges
    GROUP BY 1, 2
),
crossings AS (
    SELECT fid, polygon_no, scan, (lon + lon1) / 2 + (scan - (lat + lat1) / 2) / (lat1 - lat) * (lon1 - lon) AS x,
        (row_number() OVER (PARTITION BY fid, polygon_no ORDER BY x) - 1) // 2 AS pair_no
    FROM edges JOIN scans USING (fid, polygon_no)
    WHERE (lat > scan) != (lat1 > scan)
),
widest AS (
    SELECT fid, avg(x) AS lon, scan AS lat
    FROM crossings
    GROUP BY fid, polygon_no, scan, pair_no
    HAVING max(x) > min(x)
    QUALIFY row_number() OVER (PARTITION BY fid ORDER BY max(x) - min(x) DESC, polygon_no, pair_no) = 1
)
SELECT fid, parcel_id, lon, lat FROM parcel_rows LEFT JOIN widest USING (fid)
