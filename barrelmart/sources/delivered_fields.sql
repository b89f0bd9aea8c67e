-- The unquoted fields of every non-empty line; null if the line is not one CSV record.
SELECT entrega_id,
       CASE WHEN regexp_full_match(texto || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
           nullif(if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2]), '')
           FOR field IN regexp_extract_all(texto || ',', '("([^"]|"")*"|[^",\r\n]*),')
       ] END AS fields
FROM (FROM lineas_csv UNION ALL FROM lineas_series)
WHERE texto <> ''
