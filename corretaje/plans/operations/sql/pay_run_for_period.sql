SELECT periodseq, periodo, last(id ORDER BY fecha_hora, id) AS run_id, max(fecha_hora) AS fecha_hora, count(*) AS n_runs
FROM (SELECT DISTINCT seq AS periodseq, name AS periodo FROM live_catalog WHERE tipo = 'PERIOD')
JOIN registro_procesos USING (periodseq)
WHERE tipo = 'RUN' AND contains(texto, 'CompensateAndPay')
GROUP BY periodseq, periodo
