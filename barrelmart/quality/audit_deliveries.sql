WITH counted AS (
    SELECT entrega_id, fuente, count(fits) AS n_lines, count(*) FILTER (NOT fits) AS n_bad,
           CASE WHEN estado_http IS DISTINCT FROM 200 THEN 'not_downloaded'
                WHEN header IS NULL THEN 'unknown_source'
                WHEN coalesce(lower(encabezado), '') NOT IN (header, chr(65279) || header)
                    THEN 'bad_header' END AS refusal
    FROM entregas LEFT JOIN {{declared_files}} USING (fuente)
    LEFT JOIN {{checked_lines}} USING (entrega_id)
    GROUP BY ALL)
SELECT entrega_id, fuente, coalesce(refusal, if(n_bad > 0, 'bad_lines', 'good')) AS status,
       n_lines, CASE WHEN refusal IS NULL THEN n_bad END AS n_bad_lines
FROM counted
