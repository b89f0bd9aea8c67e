WITH spans (name, n_rows, first_time, last_time) AS (
    SELECT 'stg_produccion', count(*), min(periodo), max(periodo) FROM {{stg_produccion}}
    UNION ALL SELECT 'stg_produccion_empresa', count(*), min(periodo), max(periodo)
    FROM {{stg_produccion_empresa}}
    UNION ALL SELECT 'stg_precios_surtidor', count(*), min(fecha_vigencia), max(fecha_vigencia)
    FROM {{stg_precios_surtidor}}
    UNION ALL SELECT 'stg_precios_historicos', count(*), min(fecha_vigencia), max(fecha_vigencia)
    FROM {{stg_precios_historicos}}
    UNION ALL SELECT 'stg_brent', count(*), min(fecha), max(fecha) FROM {{stg_brent}}
    UNION ALL SELECT 'fct_produccion', count(*), min(periodo), max(periodo) FROM {{fct_produccion}}
    UNION ALL SELECT 'fct_produccion_empresa', count(*), min(periodo), max(periodo)
    FROM {{fct_produccion_empresa}}
    UNION ALL SELECT 'fct_precios_surtidor', count(*), min(fecha_vigencia), max(fecha_vigencia)
    FROM {{fct_precios_surtidor}}
    UNION ALL SELECT 'fct_nafta_mensual', count(*), min(periodo), max(periodo)
    FROM {{fct_nafta_mensual}}
    UNION ALL SELECT 'fct_brent_actual', count(*), min(fecha), max(fecha) FROM {{fct_brent_actual}}
    UNION ALL SELECT 'fct_brent_mensual', count(*), min(periodo), max(periodo)
    FROM {{fct_brent_mensual}}
    UNION ALL SELECT 'fct_comparativa_mensual', count(*), min(periodo), max(periodo)
    FROM {{fct_comparativa_mensual}}
    UNION ALL SELECT 'fct_indices_comparativos', count(*), min(periodo), max(periodo)
    FROM {{fct_indices_comparativos}}
    UNION ALL SELECT 'fct_indices_nafta_brent', count(*), min(periodo), max(periodo)
    FROM {{fct_indices_nafta_brent}}
    UNION ALL SELECT 'fct_posicion_historica', count(*), NULL, NULL FROM {{fct_posicion_historica}})
SELECT name, if(name LIKE 'stg%', 'staging', 'mart') AS layer, n_rows,
       first_time::DATE AS first_date, last_time::DATE AS last_date
FROM spans
