WITH main AS (
    SELECT * FROM building_parcels JOIN building_traits USING (batiment_groupe_id)
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY s_geom_groupe DESC NULLS LAST, batiment_groupe_id) = 1
)
SELECT record_id, parcel_id, parcel_id[:5] AS commune, transaction_date, property_type, price_m2, built_area_m2,
    batiment_groupe_id AS building_id, construction_year, energy_score, is_house,
    (SELECT avg(i.median_income) FROM commune_incomes i WHERE i.commune = parcel_id[:5]) AS median_income
FROM clean_sales LEFT JOIN main USING (parcel_id)
