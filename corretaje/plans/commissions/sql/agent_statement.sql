WITH months AS (
    SELECT seq AS periodseq, date_trunc('month', min(startdate))::DATE AS mes
    FROM live_catalog WHERE tipo = 'PERIOD' AND startdate IS NOT NULL GROUP BY seq
),
monthly AS (
    SELECT positionseq, mes, count(*) AS n_credits,
        coalesce(sum(amount) FILTER (tpo_comision = 'EMI'), 0)::DECIMAL(28, 2) AS new_business,
        coalesce(sum(amount) FILTER (tpo_comision = 'REN'), 0)::DECIMAL(28, 2) AS renewal,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
    FROM commission_credits JOIN months USING (periodseq) GROUP BY ALL
)
SELECT m.*, sum(m.total) OVER (PARTITION BY m.positionseq, year(m.mes) ORDER BY m.mes)::DECIMAL(28, 2) AS year_to_date,
    (m.total - coalesce(earlier.total, 0))::DECIMAL(28, 2) AS month_change,
    rank() OVER (PARTITION BY m.mes ORDER BY m.total DESC) AS month_rank
FROM monthly m
LEFT JOIN monthly earlier ON earlier.positionseq = m.positionseq AND earlier.mes = m.mes - INTERVAL 1 MONTH
