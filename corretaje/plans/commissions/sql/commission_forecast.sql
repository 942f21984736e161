WITH months AS (
    SELECT seq AS periodseq, date_diff('month', DATE '2023-01-01', min(startdate)) AS x
    FROM live_catalog WHERE tipo = 'PERIOD' GROUP BY seq HAVING x BETWEEN 0 AND 21
),
monthly AS (
    SELECT positionseq, x, sum(amount) AS total FROM commission_credits JOIN months USING (periodseq) GROUP BY ALL
),
points AS (
    SELECT grid.*, coalesce(total, 0)::DOUBLE AS y, monthly.x IS NOT NULL AS has_credits
    FROM (SELECT positionseq, unnest(range(22)) AS x FROM (SELECT DISTINCT positionseq FROM monthly)) grid
    LEFT JOIN monthly ON monthly.positionseq = grid.positionseq AND monthly.x = grid.x
),
fits AS (
    SELECT positionseq, count(*) FILTER (has_credits)::INT AS n_months,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY positionseq
)
SELECT positionseq, n_months, slope, intercept, intercept + 22 * slope AS forecast,
    sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM fits JOIN points USING (positionseq)
GROUP BY positionseq, n_months, slope, intercept
