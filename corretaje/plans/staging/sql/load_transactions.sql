WITH lines AS (
    FROM txn_lines
    WHERE len(orderid) BETWEEN 1 AND 40 AND len(eventtypeid) BETWEEN 1 AND 40
        AND linenumber IS NOT NULL AND sublinenumber IS NOT NULL AND fecha IS NOT NULL AND importe IS NOT NULL
        AND (len(moneda) > 255 OR len(comentario) > 255 OR len(batchname) > 90) IS NOT TRUE
),
copies AS (
    SELECT 'STORED' AS kind, salestransactionseq AS id, batchname, orderid, linenumber, sublinenumber, eventtypeid,
        coalesce(len(assignments), 0) AS n_assignments
    FROM cs_salestransaction
    UNION ALL
    SELECT 'TXN', id, batchname, orderid, linenumber, sublinenumber, eventtypeid, NULL FROM lines
),
followed AS (
    SELECT kind, copies.id, copies.batchname, n_assignments,
        min(lines.id) FILTER (kind = 'STORED' OR lines.id > copies.id) AS replaced_by
    FROM copies LEFT JOIN lines USING (orderid, linenumber, sublinenumber, eventtypeid)
    GROUP BY kind, copies.id, copies.batchname, n_assignments
)
SELECT kind, id, batchname, if(replaced_by IS NULL, 'LIVE', 'HIST') AS place, replaced_by, n_assignments FROM followed
