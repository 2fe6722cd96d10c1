SELECT record_id, s.parcel_id, s.transaction_date, s.price_eur, s.price_m2, s.built_area_m2, s.land_area_m2,
    s.main_rooms, s.property_type,
    CASE
        WHEN strict.price_eur IS NULL THEN 'recovered'
        WHEN strict.parcel_id IS DISTINCT FROM s.parcel_id THEN 'rekeyed'
        ELSE 'same'
    END AS outcome
FROM sale_readings s LEFT JOIN clean_sales strict USING (record_id)
WHERE lenient AND reasons = ''
