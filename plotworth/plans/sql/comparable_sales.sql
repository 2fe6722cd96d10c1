WITH latest AS (
    SELECT * FROM located_sales
    WHERE DATE '2026-01-01' - transaction_date < 365
    QUALIFY row_number() OVER (PARTITION BY fid ORDER BY transaction_date DESC, record_id DESC) = 1
),
pairs AS (
    SELECT probe.id AS probe_id, fid, record_id, property_type, price_m2,
        sqrt((probe.x - parcel.x) ** 2 + (probe.y - parcel.y) ** 2) AS distance_m
    FROM latest
        JOIN plane_points parcel ON parcel.source = 'parcel' AND parcel.id = fid
        JOIN plane_points probe ON probe.source = 'probe' AND probe.x BETWEEN parcel.x - 1001 AND parcel.x + 1001
)
SELECT probe_id, (row_number() OVER (PARTITION BY probe_id ORDER BY distance_m, fid))::INT AS nearness,
    * EXCLUDE (probe_id)
FROM pairs
WHERE distance_m <= 1000
QUALIFY nearness <= 5
