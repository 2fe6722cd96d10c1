SELECT min(record_id) AS first_record_id, max(record_id) AS last_record_id,
    parcel_id, transaction_date, price_eur, built_area_m2, main_rooms, property_type, count(*) AS n_copies
FROM clean_sales
WHERE parcel_id IS NOT NULL
GROUP BY ALL
HAVING n_copies > 1
