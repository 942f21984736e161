WITH versions AS (
    SELECT {'origen': 'POSITION', 'positionname': name, 'idproduct': ''} AS line,
        effectivestartdate AS starts, effectiveenddate AS ends
    FROM live_positions WHERE starts < ends
    UNION ALL
    SELECT {'origen': 'PLAN', 'positionname': positionname, 'idproduct': idproduct}, effectivestartdate,
        effectiveenddate
    FROM plan_comisionamiento
    WHERE positionname IS NOT NULL AND idproduct IS NOT NULL AND effectivestartdate < effectiveenddate
),
covered AS (
    SELECT line, d, count(*) FILTER (starts <= d AND d < ends) AS n
    FROM (SELECT DISTINCT line, unnest([starts, ends]) AS d FROM versions) JOIN versions USING (line)
    GROUP BY line, d
),
stretches AS (
    SELECT *, lead(d) OVER (PARTITION BY line ORDER BY d) AS next_d,
        row_number() OVER (PARTITION BY line ORDER BY d) - row_number() OVER (PARTITION BY line, least(n, 2) ORDER BY d)
            AS run
    FROM covered
)
SELECT line.origen, line.positionname, line.idproduct, min(d) AS from_date, max(next_d) AS to_date,
    if(n = 0, 'GAP', 'OVERLAP') AS problem, max(n) AS max_versions
FROM stretches
WHERE n <> 1 AND next_d IS NOT NULL
GROUP BY line.origen, line.positionname, line.idproduct, problem, run
