WITH counted AS (
    SELECT lpad(code_departement, 2, '0') AS departement, parcel_id,
        (SELECT count(*) FROM cadastre WHERE type_objet = 'parcelles' AND id = s.parcel_id) AS n_any,
        (SELECT count(*) FROM parcel_rows p WHERE p.parcel_id = s.parcel_id) AS n_national
    FROM clean_sales s JOIN sale_records USING (record_id)
)
SELECT departement,
    CASE
        WHEN parcel_id IS NULL THEN 'no_key'
        WHEN n_national = 1 THEN 'matched'
        WHEN n_national > 1 THEN 'several'
        WHEN n_any > 0 THEN 'other_srid'
        WHEN length(parcel_id) < 14 THEN 'short_key'
        ELSE 'unknown'
    END AS status,
    count(*) AS n_sales, count(DISTINCT parcel_id) AS n_parcels
FROM counted
GROUP BY 1, 2
