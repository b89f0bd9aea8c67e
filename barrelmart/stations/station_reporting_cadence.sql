WITH times AS (
    SELECT DISTINCT idempresa, latitud, longitud, fecha_vigencia
    FROM {{history_in_years}} WHERE isfinite(latitud) AND isfinite(longitud)),
gaps AS (
    SELECT *, (epoch_us(fecha_vigencia) - lag(epoch_us(fecha_vigencia)) OVER station) / 3.6e9 AS gap
    FROM times
    WINDOW station AS (PARTITION BY idempresa, latitud, longitud ORDER BY fecha_vigencia))
SELECT idempresa, latitud, longitud, count(*) AS n_times, min(fecha_vigencia) AS first_time,
       max(fecha_vigencia) AS last_time, median(gap) AS median_gap_hours, max(gap) AS max_gap_hours,
       (max(max(fecha_vigencia)::DATE) OVER () - max(fecha_vigencia)::DATE)::INT AS silent_days
FROM gaps
GROUP BY idempresa, latitud, longitud
