WITH files AS (
    SELECT entrega_id, string_split(regexp_replace(encabezado, '^\x{FEFF}', ''), ',') AS names
    FROM entregas WHERE estado_http = 200 AND encabezado IS NOT NULL),
headings AS (
    SELECT entrega_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM files),
cells AS (
    SELECT entrega_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS value
    FROM files JOIN {{delivered_fields}} USING (entrega_id)
    WHERE len(fields) = len(names))
SELECT entrega_id, column_no, column_name, count(value) AS n_values,
       CASE WHEN bool_and(regexp_full_match(value, '[+-]?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d'))
                 AND count(try_cast(value AS DATE)) = count(value) THEN 'date'
            WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
                 AND count(try_strptime(value, '%Y-%m-%d %H:%M:%S')) = count(value) THEN 'timestamp'
            ELSE 'string' END AS detected_type
FROM headings LEFT JOIN cells USING (entrega_id, column_no)
GROUP BY entrega_id, column_no, column_name
