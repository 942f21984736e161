WITH placed AS (
    SELECT *, EXISTS (
        FROM txn_lines l
        WHERE t.orderid = l.orderid AND t.linenumber = l.linenumber AND t.sublinenumber = l.sublinenumber
            AND t.eventtypeid = l.eventtypeid
    ) AS moved
    FROM cs_salestransaction t
)
SELECT kind, if(moved, 'HIST', 'LIVE') AS place, salestransactionseq, orderid, linenumber, sublinenumber, eventtypeid,
    setnumber, positionname, if(moved, 9001::BIGINT, NULL) AS id_proceso
FROM placed
JOIN (
    SELECT 'ASSIGNMENT' AS kind, salestransactionseq, setnumber, positionname FROM flat_assignments
    UNION ALL
    SELECT 'TRANSACTION', salestransactionseq, NULL, NULL FROM cs_salestransaction
) USING (salestransactionseq)
