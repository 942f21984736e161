SELECT (SELECT coalesce(max(salestransactionseq), 0) FROM cs_salestransaction) + row_number() OVER (ORDER BY id)
        AS stagesalestransactionseq,
    id AS line_id, batchname AS file_name_out, batchname AS file_name_in, batchname, orderid, linenumber, sublinenumber,
    eventtypeid, importe::DECIMAL(25, 10) AS value, moneda AS unittypeforvalue, fecha::TIMESTAMP AS compensationdate,
    comentario AS comments
FROM txn_lines
WHERE len(orderid) BETWEEN 1 AND 40 AND len(eventtypeid) BETWEEN 1 AND 40
    AND linenumber IS NOT NULL AND sublinenumber IS NOT NULL AND fecha IS NOT NULL AND importe IS NOT NULL
    AND coalesce(len(moneda), 0) <= 255 AND coalesce(len(comentario), 0) <= 255 AND len(batchname) <= 90
