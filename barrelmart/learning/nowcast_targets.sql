-- The rows of the nowcast, without the prediction itself.
WITH volumes AS (FROM {{company_months}}),
targets AS (
    SELECT unnest(generate_series(max(periodo) - INTERVAL 12 MONTH, max(periodo),
                                  INTERVAL 1 MONTH))::DATE AS target
    FROM volumes),
established AS (
    SELECT empresa, target AS periodo, arg_max(volume_m3_dia, volumes.periodo) AS last_m3_dia
    FROM targets JOIN volumes ON volumes.periodo < target
    WHERE volume_m3_dia > 0
    GROUP BY empresa, target
    HAVING count(*) >= 12 AND max(volumes.periodo) >= target - INTERVAL 3 MONTH)
SELECT empresa, periodo, volume_m3_dia AS reported_m3_dia, last_m3_dia
FROM established LEFT JOIN volumes USING (empresa, periodo)
