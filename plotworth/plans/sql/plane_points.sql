-- Parcel points and map probes in the grid's equal-area plane.
WITH points AS (
    SELECT 'parcel' AS source, fid AS id, lon, lat FROM parcel_points WHERE lon IS NOT NULL
    UNION SELECT 'probe', probe_id, lon, lat FROM map_probes WHERE abs(lon) <= 180 AND abs(lat) <= 90
),
authalic AS (
    SELECT *, sqrt(2 / 298.257223563 - 1 / 298.257223563 ** 2) AS e,
        [sin(radians(lat)), sin(radians(47)), 1] AS sines
    FROM points
),
zones AS (
    SELECT *, list_transform(
        sines, lambda s: (1 - e * e) * (s / (1 - e * e * s * s) - ln((1 - e * s) / (1 + e * s)) / (2 * e))
    ) AS q
    FROM authalic
),
angles AS (
    SELECT *, asin(q[1] / q[3]) AS b, asin(q[2] / q[3]) AS b0, radians(lon - 2.35) AS turn,
        6378137 * sqrt(q[3] / 2) AS radius
    FROM zones
),
scales AS (
    SELECT *, 6378137 * cos(radians(47)) / sqrt(1 - (e * sines[2]) ** 2) / radius / cos(b0) AS stretch,
        radius * sqrt(2 / (1 + sin(b0) * sin(b) + cos(b0) * cos(b) * cos(turn))) AS scale
    FROM angles
)
SELECT source, id, scale * stretch * cos(b) * sin(turn) AS x,
    scale / stretch * (cos(b0) * sin(b) - sin(b0) * cos(b) * cos(turn)) AS y
FROM scales
