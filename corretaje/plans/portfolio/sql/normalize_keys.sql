SELECT ramo, idmodalidad, num_poliza, num_anualidad, 0::BIGINT AS num_fianza,
    if(idpais BETWEEN 1 AND 52, 116, idpais) AS idpais,
    lpad(idmediador, 4, '0') || '-' || lpad(idsubclave, 4, '0') AS positionname, idmediador, idsubclave, batchname
FROM movimiento_polizas WHERE ramo = 'CREDITO'
UNION ALL
SELECT ramo, idmodalidad, num_poliza, 0, num_aval_fianza, idpais,
    lpad(regexp_extract(idmediador, '(?s)^([^-]*)-(.*)', 1), 4, '0') || '-'
        || lpad(regexp_extract(idmediador, '(?s)^([^-]*)-(.*)', 2), 4, '0'),
    idmediador, idsubclave, batchname
FROM movimiento_polizas WHERE ramo = 'CAUCION'
