WITH earnings AS (
    SELECT periodseq,
        coalesce((SELECT min(positionname) FROM modificar_mediador m WHERE m.positionseq = c.positionseq), 'UNKNOWN')
            AS positionname,
        amount
    FROM commission_credits c WHERE genericattribute9 = 'CB'
),
e AS (SELECT periodseq, positionname, count(*) AS n, sum(amount) AS total FROM earnings GROUP BY ALL),
s AS (
    SELECT periodseq, coalesce(positionname, 'UNKNOWN') AS positionname, count(*) AS n, sum(importe) AS total
    FROM liquidaciones
    WHERE tipo = 'RECIBO' AND periodseq IS NOT NULL AND concepto IN ('COM_CREDITO', 'COM_CAUCION')
    GROUP BY ALL
)
SELECT periodseq, positionname, coalesce(e.n, 0) AS n_credits, coalesce(s.n, 0) AS n_items,
    coalesce(e.total, 0)::DECIMAL(28, 2) AS earned, coalesce(s.total, 0)::DECIMAL(28, 2) AS settled,
    (earned - settled)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN s.n IS NULL THEN 'UNSETTLED'
        WHEN e.n IS NULL THEN 'UNEARNED'
        WHEN earned = settled THEN 'OK'
        ELSE 'DIFFERENT'
    END AS status
FROM e FULL JOIN s USING (periodseq, positionname)
