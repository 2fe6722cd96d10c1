SELECT record_id, fid, parcel_id, transaction_date, price_m2, property_type, lon, lat,
    exp(0.00095 * (transaction_date - DATE '2026-01-01')) AS weight
FROM clean_sales JOIN parcel_points USING (parcel_id)
WHERE lon IS NOT NULL
