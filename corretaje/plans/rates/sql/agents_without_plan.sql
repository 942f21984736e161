WITH surety AS (
    SELECT positionname FROM plan_comisionamiento
    WHERE ramo = 'CAUCION' AND idproduct = '091' AND DATE '2024-10-31' BETWEEN effectivestartdate AND effectiveenddate
)
SELECT positionseq, positionname, cod_mediador, subclave, tipo_mediador,
    EXISTS (FROM surety s WHERE s.positionname IS NULL) AS hidden_by_null
FROM modificar_mediador ANTI JOIN surety USING (positionname)
WHERE cod_pais = 116 AND contains(positionname, '-') AND NOT starts_with(positionname, '0007')
