SELECT coalesce(t.salestransactionseq, c.salestransactionseq) AS salestransactionseq,
    CASE
        WHEN t.salestransactionseq IS NULL THEN 'ORPHAN'
        WHEN c.n > 0 THEN 'CREDITED'
        WHEN t.estado = 'ENVIADA' THEN 'UNCREDITED'
        ELSE 'NOT_SENT'
    END AS status,
    coalesce(c.n, 0) AS n_credits, coalesce(c.total, 0)::DECIMAL(28, 2) AS commission
FROM cs_salestransaction t
FULL JOIN (
    SELECT salestransactionseq, count(*) AS n, sum(round(genericnumber3, 2)) AS total
    FROM cs_credit WHERE salestransactionseq IS NOT NULL GROUP BY salestransactionseq
) c ON c.salestransactionseq = t.salestransactionseq
