SELECT *, fecha = max(fecha) OVER () AS es_ultimo_dato FROM {{stg_brent}}
