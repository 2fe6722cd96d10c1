-- EPSG:2154: eccentricity, cone constant, radius at the equator, and northing of the pole.
WITH parallels AS (
    SELECT sqrt(2 / 298.257222101 - 1 / 298.257222101 ** 2) AS e, unnest([44.0, 49.0, 46.5]) AS lat,
        radians(lat) AS phi,
        cos(phi) / sqrt(1 - (e * sin(phi)) ** 2) AS m,
        tan(pi() / 4 - phi / 2) * ((1 + e * sin(phi)) / (1 - e * sin(phi))) ** (e / 2) AS t
),
listed AS (SELECT any_value(e) AS e, list(m ORDER BY lat) AS m, list(t ORDER BY lat) AS t FROM parallels)
SELECT e, ln(m[1] / m[3]) / ln(t[1] / t[3]) AS cone, 6378137 * m[1] / cone / t[1] ** cone AS radius,
    6600000 + radius * t[2] ** cone AS pole
FROM listed
