WITH texts AS (
    SELECT idempresa, latitud, longitud, geojson, count(*) AS n_rows,
           CASE WHEN json_valid(geojson) THEN geojson::JSON END AS shape
    FROM precios_surtidor GROUP BY idempresa, latitud, longitud, geojson),
points AS (
    SELECT *, (shape ->> '$.type') = 'Point' AND json_array_length(shape, '$.coordinates') = 2
              AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'],
                               json_type(shape, '$.coordinates[*]')) AS readable,
           if(readable, try_cast(shape ->> '$.coordinates[0]' AS DOUBLE), NULL) AS point_longitud,
           if(readable, try_cast(shape ->> '$.coordinates[1]' AS DOUBLE), NULL) AS point_latitud
    FROM texts)
SELECT * EXCLUDE (shape, readable),
       CASE WHEN coalesce(geojson, '') = '' THEN 'missing'
            WHEN readable IS NOT TRUE THEN 'unreadable'
            WHEN latitud + longitud IS NULL THEN 'only_geojson'
            WHEN greatest(abs(latitud - point_latitud), abs(longitud - point_longitud)) <= 5e-7
                THEN 'match'
            WHEN greatest(abs(latitud - point_longitud), abs(longitud - point_latitud)) <= 5e-7
                THEN 'swapped'
            ELSE 'differs' END AS status
FROM points
