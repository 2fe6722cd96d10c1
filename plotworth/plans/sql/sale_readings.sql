-- Every deed line typed twice, strictly and leniently, with the rules that it fails.
WITH lines AS (SELECT *, unnest([false, true]) AS lenient FROM sale_records),
digits AS (
    SELECT *, list_transform(
        [valeur_fonciere, surface_reelle_bati, surface_terrain, nombre_pieces_principales],
        lambda t: replace(
            if(lenient, array_to_string(regexp_extract_all(t, '[\d,]'), ''), regexp_replace(t, '[^\d,]', '')), ',', '.'
        )
    ) AS texts
    FROM lines
),
numbers AS (
    SELECT *,
        list_transform(texts, lambda t: CASE WHEN regexp_full_match(t, '\d+\.?\d*|\.\d+') THEN try_cast(
            try_cast('0' || split_part(t, '.', 1) AS HUGEINT) + (split_part(t, '.', 2) >= '5')::INT AS INT
        ) END) AS n,
        upper(trim(section, ' ')) AS letters,
        CASE WHEN regexp_full_match(date_mutation, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d')
            THEN try_strptime(date_mutation, ['%d/%m/%Y', '%Y-%m-%d'])::DATE END AS day
    FROM digits
),
typed AS (
    SELECT *,
        lpad(code_departement, 2, '0') || lpad(code_commune, 3, '0') || lpad(coalesce(prefixe_de_section, ''), 3, '0')
            || if(lenient AND length(letters) = 1, '0', '') || letters || lpad(trim(no_plan, ' '), 4, '0') AS parcel_id,
        if(year(day) > 0, day, NULL) AS transaction_date,
        n[1] AS price_eur,
        round_even(n[1] / nullif(n[2], 0), 0)::INT AS price_m2,
        n[2] AS built_area_m2,
        n[3] AS land_area_m2,
        n[4] AS main_rooms,
        type_local AS property_type
    FROM numbers
)
SELECT *, concat_ws(',',
    if(nature_mutation = 'Vente', NULL, 'nature'),
    if(transaction_date IS NULL, 'date', NULL),
    if(code_departement || commune || code_postal IS NULL, 'location', NULL),
    if(price_eur >= 1e4 AND price_eur <= 1e7, NULL, 'price'),
    if(price_m2 >= 100 AND price_m2 <= 5e4, NULL, 'unit_price'),
    if(type_local IN ('Maison', 'Appartement'), NULL, 'type'),
    if(main_rooms >= 1 AND main_rooms <= 10, NULL, 'rooms'),
    if(premier_lot IS NULL, 'no_lot', NULL),
    if(deuxieme_lot IS NULL, NULL, 'several_lots')
) AS reasons
FROM typed
