SELECT name, row_number() OVER (PARTITION BY name ORDER BY periodo)::INT AS row_no, * EXCLUDE (name)
FROM (SELECT 'fct_comparativa_mensual' AS name, * FROM {{fct_comparativa_mensual}}
      UNION ALL BY NAME
      SELECT 'fct_indices_comparativos' AS name, * FROM {{fct_indices_comparativos}}
      UNION ALL BY NAME
      SELECT 'fct_indices_nafta_brent' AS name, * FROM {{fct_indices_nafta_brent}})
