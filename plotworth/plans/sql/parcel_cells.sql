-- The nearest of the four centres around each point.
WITH around AS (
    SELECT *, floor((x * ry - y * rx) / area)::INT + unnest([0, 0, 1, 1]) AS q,
        floor((y * qx - x * qy) / area)::INT + unnest([0, 1, 0, 1]) AS r
    FROM plane_points JOIN grid_axes ON source = 'parcel'
)
SELECT fid, parcel_id, res, q, r, (res::BIGINT << 56) + ((q + (1::BIGINT << 27)) << 28) + r + (1 << 27) AS cell
FROM around JOIN parcel_rows ON fid = id
QUALIFY row_number() OVER (
    PARTITION BY fid, res ORDER BY (q * qx + r * rx - x) ** 2 + (q * qy + r * ry - y) ** 2, q, r
) = 1
