WITH stacked AS (
    SELECT 'produccion_nacional' AS indicador, periodo, output AS valor FROM {{national_months}}
    UNION ALL
    SELECT 'brent', periodo, brent FROM {{brent_months}})
SELECT indicador, arg_max(valor, periodo) AS valor_actual,
       min(valor) AS valor_minimo, max(valor) AS valor_maximo,
       round(100 * (valor_actual - min(valor)) / nullif(max(valor) - min(valor), 0), 2)
           AS pct_posicion_historica
FROM stacked
WHERE valor IS NOT NULL
GROUP BY indicador
