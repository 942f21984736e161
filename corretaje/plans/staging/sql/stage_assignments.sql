WITH highest AS (
    SELECT orderid, linenumber, sublinenumber, eventtypeid, max(setnumber) AS taken
    FROM cs_salestransaction JOIN flat_assignments USING (salestransactionseq)
    GROUP BY ALL
)
SELECT id AS line_id, batchname, orderid, linenumber, sublinenumber, eventtypeid,
    (coalesce(taken, 0) + row_number() OVER same_key)::INT AS setnumber, positionname, cuota
FROM asig_lines LEFT JOIN highest USING (orderid, linenumber, sublinenumber, eventtypeid)
WHERE len(orderid) BETWEEN 1 AND 40 AND len(eventtypeid) BETWEEN 1 AND 40 AND len(positionname) BETWEEN 1 AND 127
    AND linenumber IS NOT NULL AND sublinenumber IS NOT NULL
WINDOW same_key AS (PARTITION BY orderid, linenumber, sublinenumber, eventtypeid ORDER BY id)
