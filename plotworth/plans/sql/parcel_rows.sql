SELECT fid, id AS parcel_id, updated, contenance, geometry
FROM cadastre
WHERE geom_srid = 2154 AND type_objet = 'parcelles'
