SELECT record_id, parcel_id, transaction_date, price_eur, price_m2, built_area_m2, land_area_m2, main_rooms,
    property_type
FROM sale_readings
WHERE NOT lenient
