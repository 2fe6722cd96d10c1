WITH plots AS (
    SELECT batiment_groupe_id, parcel_id, max(contenance) AS land
    FROM building_parcels LEFT JOIN parcel_rows USING (parcel_id)
    GROUP BY 1, 2
)
SELECT batiment_groupe_id AS building_id, code_iris AS neighborhood_id, CAST(s_geom_groupe AS REAL) AS building_area,
    sum(land)::BIGINT AS parcel_area, construction_year, energy_score, is_house
FROM building_traits JOIN plots USING (batiment_groupe_id)
GROUP BY ALL
