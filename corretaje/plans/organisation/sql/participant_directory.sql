SELECT DISTINCT m.positionname AS codmediador, m.nombre_mediador AS mediador,
    if(contains(u.payeeid, 'US'), 'ADICIONAL', 'PRINCIPAL') AS tipo_usuario, u.payeeid AS cod_usuario, userid,
    participantemail AS email, if(firstname IS NULL, '', firstname || ' ') || lastname AS usuario,
    effectivestartdate, effectiveenddate, businessunit AS pais
FROM live_positions u JOIN named_agents m ON m.payeeid = split_part(u.payeeid, '-', 1) || '-0000'
WHERE islast = 1 AND participantemail IS NOT NULL AND contains(u.payeeid, '-')
