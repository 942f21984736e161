WITH ends AS (
    SELECT startdate AS end_date, max(coalesce(fec_real_cie, fec_pre_cie)) AS closed_on,
        startdate - INTERVAL 18 MONTH AS start_date
    FROM live_catalog WHERE tipo = 'PERIOD' GROUP BY startdate
),
versions AS (
    SELECT name, positionseq, end_date
    FROM live_positions JOIN ends ON effectivestartdate <= end_date AND end_date < effectiveenddate
),
entries AS (
    SELECT true AS is_credit, v.name, v.end_date, c.genericattribute3 AS producto, c.genericattribute5 AS poliza,
        p.startdate AS dated, c.value AS points
    FROM versions v JOIN cs_credit c USING (positionseq)
    JOIN live_catalog p ON p.tipo = 'PERIOD' AND p.seq = c.periodseq
    UNION ALL
    SELECT false, name, end_date, producto, num_poliza, fecha_compensacion, if(concepto = 'NMPRODUC', -puntos, puntos)
    FROM (SELECT DISTINCT name, end_date FROM versions) JOIN puntos_lines ON positionname = name
),
counted AS (
    FROM entries e JOIN ends USING (end_date)
    WHERE dated >= start_date AND NOT regexp_full_match(producto, '(?s)04_(47|72|8[0-6])|(37|92|93|94).+')
        AND NOT EXISTS (
            FROM polizas_lines l
            WHERE l.cod_ramo = if(contains(producto, '_'), split_part(producto, '_', 1), '')
                AND (l.num_poliza = e.poliza) IS NOT FALSE AND l.fec_inic_movim <= closed_on
                AND (l.fec_prev_prox_anul IS NOT NULL OR l.fec_prev_prox_red IS NOT NULL)
        )
),
credited AS (
    SELECT name, end_date, round(sum(points), 2) AS points, date_sub('month', min(dated), end_date) AS reach
    FROM counted WHERE is_credit AND dated < end_date GROUP BY name, end_date
),
detailed AS (
    SELECT name, end_date, sum(d.points) AS points
    FROM counted d JOIN credited USING (name, end_date)
    WHERE NOT is_credit AND dated < end_date + to_months(reach::INT) GROUP BY name, end_date
)
SELECT name AS positionname, end_date, coalesce(c.points, 0)::DECIMAL(28, 2) AS credit_points,
    coalesce(d.points, 0)::DECIMAL(28, 2) AS detail_points, (credit_points + detail_points)::DECIMAL(28, 2) AS points
FROM (SELECT DISTINCT name, end_date FROM versions)
LEFT JOIN credited c USING (name, end_date)
LEFT JOIN detailed d USING (name, end_date)
