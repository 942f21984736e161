SELECT table_name, table_name || '_bkp_20241105' AS backup, true AS is_new, n_rows
FROM (
    SELECT 'cartera' AS table_name, count(*) AS n_rows FROM cartera
    UNION ALL SELECT 'plan_comisionamiento', count(*) FROM plan_comisionamiento
    UNION ALL SELECT 'liquidaciones', count(*) FROM liquidaciones
)
