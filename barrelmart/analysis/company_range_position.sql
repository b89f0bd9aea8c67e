SELECT empresa, max(month) AS periodo, arg_max(volume, month) AS valor_actual,
       min(volume) AS valor_minimo, max(volume) AS valor_maximo,
       first(month ORDER BY volume DESC, month) AS peak_period,
       100 * (valor_actual - min(volume)) / nullif(max(volume) - min(volume), 0)
           AS pct_posicion_historica
FROM (SELECT empresa, periodo AS month, round(volume_m3_dia, 6) AS volume
      FROM {{reliable_company_months}})
GROUP BY empresa
