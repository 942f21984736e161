WITH collected AS (
    SELECT cod_operacion, cod_aval, num_recibo, if(cod_riesgo = 'RE', 2, 1)::BIGINT AS linenumber, max(id) AS receipt_id
    FROM movimiento_recibos
    WHERE tipo_mvto = '13' AND cod_operacion IS NOT NULL AND cod_aval IS NOT NULL AND num_recibo IS NOT NULL
    GROUP BY ALL
),
earnings AS (
    SELECT receipt_id, count(DISTINCT t.salestransactionseq) AS n_transactions, count(creditseq) AS n_credits,
        bool_and(t.estado IS NOT DISTINCT FROM 'SIN MEDIADOR') AS is_direct,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS earned
    FROM collected r
    LEFT JOIN cs_salestransaction t ON t.eventtypeid = 'COBRO' AND t.linenumber = r.linenumber
        AND t.orderid = left(cod_operacion, 11) || '-' || cod_aval || '-' || num_recibo
    LEFT JOIN commission_credits c ON c.salestransactionseq = t.salestransactionseq
    GROUP BY ALL
),
settlements AS (
    SELECT receipt_id, count(iddoc) AS n_lines, coalesce(sum(importe), 0)::DECIMAL(28, 2) AS settled
    FROM collected LEFT JOIN (FROM liquidaciones WHERE tipo = 'DETALLE_RECIBO' AND eventtypeid = 'COBRO')
        USING (cod_operacion, cod_aval, num_recibo, linenumber)
    GROUP BY ALL
)
SELECT collected.*, n_transactions, n_credits, n_lines, earned, settled,
    CASE
        WHEN n_transactions = 0 THEN 'NO_TRANSACTION'
        WHEN n_credits = 0 THEN if(is_direct, 'DIRECT', 'NO_CREDIT')
        WHEN n_lines = 0 THEN 'UNSETTLED'
        WHEN earned <> settled THEN 'DIFFERENT'
        ELSE 'OK'
    END AS status
FROM collected JOIN earnings USING (receipt_id) JOIN settlements USING (receipt_id)
