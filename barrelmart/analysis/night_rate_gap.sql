WITH reports AS {{station_reports}},
by_day AS (
    SELECT * EXCLUDE (idtipohorario) RENAME (precio AS day_price)
    FROM reports WHERE idtipohorario = 1),
by_night AS (
    SELECT * EXCLUDE (idtipohorario) RENAME (precio AS night_price)
    FROM reports WHERE idtipohorario = 2)
SELECT idproducto, date_trunc('month', fecha_vigencia)::DATE AS periodo,
       count(day_price + night_price) AS n_pairs,
       count(*) - count(day_price + night_price) AS n_unpaired,
       count(*) FILTER (night_price < day_price) AS n_night_cheaper,
       count(*) FILTER (night_price > day_price) AS n_night_dearer,
       avg(night_price / day_price) AS mean_ratio
FROM by_day NATURAL FULL JOIN by_night
GROUP BY ALL
