SELECT entrega_id, fields, coalesce(len(fields) = length(types) AND list_bool_and([
    value IS NULL OR CASE types[place]
        WHEN 'i' THEN regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS INT) IS NOT NULL
        WHEN 'b' THEN regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN 'f' THEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        WHEN 'd' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d')
                      AND try_cast(value AS DATE) IS NOT NULL
        WHEN 't' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                      AND try_strptime(value, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        ELSE true END
    FOR value, place IN fields]), false) AS fits
FROM {{delivered_fields}} JOIN entregas USING (entrega_id)
LEFT JOIN {{declared_files}} USING (fuente)
