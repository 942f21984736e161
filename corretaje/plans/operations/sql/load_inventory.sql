SELECT batchname, count(*) FILTER (source = 1) AS n_receipts, count(*) FILTER (source = 2) AS n_transactions,
    count(*) FILTER (source = 3) AS n_movements, count(*) FILTER (source = 4) AS n_lines,
    count(*) FILTER (source = 5) AS n_portfolio, min(createdate) AS first_seen, max(createdate) AS last_seen
FROM (
    SELECT 1 AS source, batchname, createdate FROM movimiento_recibos
    UNION ALL SELECT 2, batchname, NULL FROM cs_salestransaction
    UNION ALL SELECT 3, batchname, createdate FROM movimiento_polizas
    UNION ALL SELECT 4, batchname, createdate FROM lineas_fichero
    UNION ALL SELECT 5, modif_source, createdate FROM cartera
)
WHERE batchname IS NOT NULL
GROUP BY batchname
