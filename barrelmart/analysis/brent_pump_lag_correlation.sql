WITH fuels AS (SELECT idproducto, periodo, avg(precio) AS price FROM {{filed_prices}} GROUP BY ALL),
crude AS (FROM {{brent_months}} WHERE brent > 0),
pairs AS (
    SELECT this.idproducto, lag_months, ln(this.price / earlier.price) AS y,
           ln(quote.brent / earlier_quote.brent) AS x
    FROM (SELECT *, unnest(range(7))::INT AS lag_months FROM fuels) this
    LEFT JOIN fuels earlier
        ON earlier.idproducto = this.idproducto AND earlier.periodo = this.periodo - to_months(1)
    LEFT JOIN crude quote ON quote.periodo = this.periodo - to_months(lag_months)
    LEFT JOIN crude earlier_quote ON earlier_quote.periodo = quote.periodo - to_months(1))
SELECT idproducto, lag_months, count(x + y) AS n_months,
       CASE WHEN n_months >= 3 AND regr_sxx(y, x) > 1e-20 AND regr_syy(y, x) > 1e-20
            THEN corr(y, x) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(y, x) END AS pass_through
FROM pairs
GROUP BY idproducto, lag_months
