WITH sides AS (
    SELECT strptime(trim(indice_tiempo), '%Y-%m')::DATE AS periodo, empresa,
           bool_or(NOT is_new) AS in_old, bool_or(is_new) AS in_new,
           round(sum(produccion_petroleo_promedio_dia_m3) FILTER (NOT is_new), 6) AS old_m3_dia,
           round(sum(produccion_petroleo_promedio_dia_m3) FILTER (is_new), 6) AS new_m3_dia
    FROM (SELECT false AS is_new, * FROM produccion_petroleo_empresa
          UNION ALL SELECT true, * FROM {{load_company_production}})
    WHERE empresa IS NOT NULL AND indice_tiempo IS NOT NULL
    GROUP BY ALL)
SELECT periodo, empresa,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'withdrawn'
            WHEN old_m3_dia IS DISTINCT FROM new_m3_dia THEN 'revised' END AS change,
       old_m3_dia, new_m3_dia,
       (periodo < (SELECT max(periodo) FROM sides WHERE in_old)) IS TRUE AS was_reliable
FROM sides
WHERE change IS NOT NULL
