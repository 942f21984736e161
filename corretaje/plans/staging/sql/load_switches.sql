SELECT batchname, switched_on, count(*) AS n_lines
FROM (
    SELECT batchname, EXISTS (
        FROM live_catalog
        WHERE tipo = 'FLAG' AND name = 'CARGA_TXN' AND genericboolean1 = 1
            AND effectivestartdate <= createdate::DATE AND createdate::DATE < effectiveenddate
    ) AS switched_on
    FROM txn_lines
)
GROUP BY ALL
