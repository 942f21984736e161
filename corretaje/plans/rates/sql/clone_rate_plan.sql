SELECT * FROM plan_comisionamiento
UNION ALL
SELECT DISTINCT m.positionname, idproduct, productname, effectivestartdate, effectiveenddate, p_emision, p_renovacion,
    TIMESTAMP '2024-11-05', TIMESTAMP '2024-11-05', 'ADMIN_PORTAL', 'COPIA', ramo
FROM modificar_mediador m
JOIN plan_comisionamiento p ON p.positionname = split_part(m.positionname, '-', 1) || '-0000'
WHERE contains(m.positionname, '-') AND NOT EXISTS (FROM plan_comisionamiento o WHERE o.positionname = m.positionname)
