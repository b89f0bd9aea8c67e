SELECT observation_date AS fecha, try_cast(trim(dcoilbrenteu) AS DOUBLE) AS precio_usd_barril
FROM precio_brent
WHERE regexp_full_match(dcoilbrenteu, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
