SELECT id, orderid, linenumber, sublinenumber, eventtypeid,
    EXISTS (
        FROM cs_salestransaction t
        WHERE t.orderid = l.orderid AND t.linenumber = l.linenumber AND t.sublinenumber = l.sublinenumber
            AND t.eventtypeid = l.eventtypeid
    ) AS is_stored
FROM txn_lines l
