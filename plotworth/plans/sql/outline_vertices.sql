-- The vertices of the parcels, in EPSG:2154, and of the mainland, in degrees.
WITH outlines AS (
    SELECT 'parcel' AS source, fid, st_asgeojson(st_geomfromwkb(geometry))::JSON AS shape FROM parcel_rows
    UNION ALL
    (SELECT 'mainland', fid, feature::JSON -> 'geometry' FROM admin_outlines WHERE layer = 'country' ORDER BY 2 LIMIT 1)
),
nested AS (
    SELECT source, fid,
        format(if((shape ->> 'type') = 'Polygon', '[{}]', '{}'), shape ->> 'coordinates')::DOUBLE[][][][] AS polygons
    FROM outlines
),
polygons AS (SELECT source, fid, generate_subscripts(polygons, 1) AS polygon_no, unnest(polygons) AS rings FROM nested),
rings AS (SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons),
points AS (SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) AS point_no, unnest(ring) AS xy FROM rings)
SELECT * EXCLUDE (xy), xy[1] AS x, xy[2] AS y FROM points
