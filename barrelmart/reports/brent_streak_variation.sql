WITH quotes AS {{stg_brent}},
changes AS (
    SELECT fecha, lag(precio_usd_barril) OVER (ORDER BY fecha) AS previous_price
    FROM quotes
    QUALIFY previous_price IS DISTINCT FROM precio_usd_barril),
streaks AS (SELECT *, row_number() OVER (ORDER BY fecha) AS streak_id FROM changes)
SELECT quotes.fecha, precio_usd_barril, streak_id, previous_price,
       precio_usd_barril / nullif(previous_price, 0) - 1 AS variation
FROM quotes ASOF JOIN streaks ON quotes.fecha >= streaks.fecha
