WITH earnings AS (
    SELECT * EXCLUDE (tpo_comision), if(name LIKE '%Caucion', 'COM_CAUCION', 'COM_CREDITO') AS concepto,
        genericattribute9 AS state
    FROM commission_credits
    UNION ALL
    SELECT *, round(genericnumber3, 2), 'SERVICIOS', genericattribute9
    FROM cs_credit WHERE name = 'CD_SP_Ingresos_Servicios'
    UNION ALL
    SELECT *, round(value, 2), 'OTROS', NULL FROM cs_credit
    WHERE name IN (
        'CD_SP_Subvenciones_Fijas', 'CD_SP_Subvenciones_Complementaria', 'CD_SP_GastosAgencia', 'CD_SP_Prestamo_Cuota'
    )
),
documents AS (SELECT DISTINCT * FROM liquidaciones),
amounts AS (
    SELECT periodseq, compensationdate::DATE AS fechadatos,
        (
            SELECT min(company.name) FROM catalogo company JOIN modificar_mediador agent ON idpais = cod_pais
            WHERE tipo = 'COMPANY' AND agent.positionseq = earnings.positionseq
        ) AS sociedad,
        (SELECT min(name) FROM live_catalog WHERE tipo = 'UNITTYPE' AND seq = unittypeforvalue) AS moneda,
        concepto, productid,
        CASE
            WHEN concepto = 'OTROS' THEN ['GASTO', 'EXIGIBLE']
            WHEN state IN ('PP', 'AN') THEN ['GASTO', 'DEVENGADO']
            WHEN state IN ('CB', 'DV') THEN ['DEVENGADO', 'EXIGIBLE']
        END AS uses,
        amount
    FROM earnings LEFT JOIN cs_salestransaction USING (salestransactionseq)
    UNION ALL
    SELECT item.periodseq, item.createdate::DATE, item.sociedad, item.moneda, item.concepto, line.productid,
        ['EXIGIBLE', 'LIQUIDADO'], line.importe
    FROM documents item JOIN documents line USING (iddoc)
    WHERE item.tipo = 'RECIBO' AND line.tipo = 'DETALLE_RECIBO'
),
postings AS (
    SELECT periodseq, fechadatos, sociedad, moneda, concepto, productid, uses[side] AS uso,
        coalesce(sum(amount) FILTER (side = 1), 0)::DECIMAL(28, 2) AS debe,
        coalesce(sum(amount) FILTER (side = 2), 0)::DECIMAL(28, 2) AS haber
    FROM amounts, (VALUES (1), (2)) sides(side)
    WHERE uses IS NOT NULL AND periodseq IN (SELECT seq FROM live_catalog WHERE tipo = 'PERIOD')
    GROUP BY ALL
),
chart AS (
    SELECT sociedad, concepto, uso, if(count(*) = 1, min(cuenta), NULL) AS cuenta,
        if(count(*) = 1, 'OK', 'AMBIGUOUS') AS status
    FROM cuentas_contables WHERE removedate = '2200-01-01' GROUP BY ALL
)
SELECT postings.* EXCLUDE (debe, haber), cuenta,
    coalesce(status, if(sociedad IS NULL, 'NO_COMPANY', 'NO_ACCOUNT')) AS account_status, debe, haber
FROM postings LEFT JOIN chart USING (sociedad, concepto, uso)
