SELECT positionname, count(DISTINCT salestransactionseq) AS n_transactions
FROM cs_salestransaction LEFT JOIN flat_assignments USING (salestransactionseq)
ANTI JOIN modificar_mediador USING (positionname)
GROUP BY positionname
