SELECT parcel_id, fid, updated, contenance AS land_area_sqm, geometry
FROM parcel_rows
WHERE parcel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY updated DESC NULLS LAST, fid DESC) = 1
