-- The two step vectors of each resolution, and the area of a cell.
SELECT res::INT AS res, 737300 * 7 ** (8 - res) AS area, sqrt(2 * area / sqrt(3)) AS step,
    res % 2 * asin(sqrt(3 / 28)) AS turn,
    step * cos(turn) AS qx, step * sin(turn) AS qy, step * cos(turn + pi() / 3) AS rx, step * sin(turn + pi() / 3) AS ry
FROM range(2, 9) AS resolutions (res)
