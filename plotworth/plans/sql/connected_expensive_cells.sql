WITH RECURSIVE expensive AS (SELECT * FROM surface_values WHERE res = 8 AND price_m2 >= 3499.5),
reach AS (
    SELECT property_type, q, r, [q, r] AS origin FROM expensive
    UNION
    SELECT e.property_type, e.q, e.r, origin
    FROM reach JOIN expensive e USING (property_type)
    WHERE greatest(abs(e.q - reach.q), abs(e.r - reach.r), abs(e.q + e.r - reach.q - reach.r)) = 1
),
zoned AS (SELECT property_type, q, r, min(origin) AS zone FROM reach GROUP BY 1, 2, 3)
SELECT property_type, zone[1] AS zone_q, zone[2] AS zone_r, count(*) AS n_cells, sum(tx_count)::BIGINT AS tx_count,
    exp(sum(sqrt(tx_count) * ln(price_m2)) / sum(sqrt(tx_count))) AS price_m2
FROM expensive JOIN zoned USING (property_type, q, r)
GROUP BY 1, 2, 3
