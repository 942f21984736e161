WITH resolved AS (
    SELECT *,
        (
            SELECT list(p.codigo) FROM live_catalog p
            WHERE tipo = 'PRODUCT' AND effectivestartdate <= fecha AND fecha < effectiveenddate
                AND starts_with(p.codigo, ramo) AND coalesce(genericattribute1, '') = confon
                AND coalesce(genericattribute2, '') = conplan AND coalesce(genericattribute3, '') = cosubp
        ) AS products,
        (
            SELECT list(name) FROM live_positions
            WHERE genericattribute1 = l.codigo AND NOT starts_with(titlename, 'TTLS')
                AND effectivestartdate <= fecha AND fecha < effectiveenddate
        ) AS positions,
        EXISTS (
            FROM live_catalog
            WHERE tipo = 'FLAG' AND name = 'CARGA_TXN' AND genericboolean1 = 1
                AND effectivestartdate <= createdate::DATE AND createdate::DATE < effectiveenddate
        ) AS switched_on,
        EXISTS (
            FROM cs_salestransaction t
            WHERE t.orderid = l.orderid AND t.linenumber = l.linenumber AND t.sublinenumber = l.sublinenumber
                AND t.eventtypeid = l.eventtypeid
        ) AS is_stored
    FROM txn_lines l
),
checked AS (
    SELECT *,
        CASE
            WHEN NOT switched_on THEN 'OFF'
            WHEN (len(orderid) BETWEEN 1 AND 40 AND len(eventtypeid) BETWEEN 1 AND 40) IS NOT TRUE
                OR len(moneda) > 255 OR len(comentario) > 255 OR len(batchname) > 90
                OR linenumber IS NULL OR sublinenumber IS NULL OR fecha IS NULL OR importe IS NULL THEN 'INVALID'
            WHEN len(products) IS DISTINCT FROM 1 THEN 'NO_PRODUCT'
            WHEN len(positions) IS DISTINCT FROM 1 THEN 'NO_POSITION'
        END AS failure
    FROM resolved
),
judged AS (
    SELECT *,
        failure IS NULL AND id = max(id) OVER (PARTITION BY orderid, linenumber, sublinenumber, eventtypeid, failure)
            AS staged
    FROM checked
)
SELECT id, coalesce(failure, if(staged, 'STAGED', 'SUPERSEDED')) AS status,
    CASE status WHEN 'OFF' THEN 0 WHEN 'STAGED' THEN 3 WHEN 'SUPERSEDED' THEN 4 ELSE 1 END AS stage_status,
    if(staged, products[1], NULL) AS productid, if(staged, positions[1], NULL) AS positionname,
    if(staged, is_stored, NULL) AS replaces,
    (SELECT coalesce(max(salestransactionseq), 0) FROM cs_salestransaction)
        + if(staged, row_number() OVER (PARTITION BY staged ORDER BY id), NULL) AS stageseq
FROM judged
