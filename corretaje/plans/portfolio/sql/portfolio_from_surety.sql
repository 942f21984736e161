SELECT ramo,
    (
        SELECT min(codigo) FROM live_catalog t
        WHERE tipo = 'TARIFF' AND t.idmodalidad = m.idmodalidad AND t.idsubmodalidad = m.idsubmodalidad
            AND t.idpais = if(m.idpais BETWEEN 1 AND 52, 116, m.idpais)
    ) AS idproduct,
    num_poliza, idmodalidad, idsubmodalidad, num_aval_fianza AS num_fianza, num_expediente, num_aval_host,
    0 AS num_anualidad, fecha_efecto AS fecha_emision, fecha_efecto, fecha_vencimiento, idpais,
    NULL::DECIMAL(18, 2) AS prima_provisional_int, NULL::DECIMAL(18, 2) AS prima_provisional_ext,
    NULL::VARCHAR AS iddivisa_int, NULL::VARCHAR AS iddivisa_ext, iddivisa_cobertura,
    NULL::DECIMAL(18, 2) AS prima_min_int, NULL::DECIMAL(18, 2) AS prima_min_ext,
    lpad(regexp_extract(idmediador, '(?s)^([^-]*)-(.*)', 1), 4, '0') AS cod_mediador,
    lpad(regexp_extract(idmediador, '(?s)^([^-]*)-(.*)', 2), 4, '0') AS cod_subclave,
    100::DECIMAL(9, 4) AS p_intermediacion, fecha_efecto AS fecha_inicio, fecha_vencimiento AS fecha_fin,
    NULL::DECIMAL(9, 4) AS p_especial_emision, NULL::DECIMAL(9, 4) AS p_especial_renovacion,
    idfiscal_tomador AS nif_tomador, nombre_tomador, NULL::DATE AS fecha_efecto_traspaso,
    1::SMALLINT AS mediador_principal_cic, 1::SMALLINT AS activo, TIMESTAMP '2024-11-05' AS createdate,
    TIMESTAMP '2024-11-05' AS modif_date, 'MANUAL_CIC' AS modif_user, batchname AS modif_source
FROM movimiento_polizas m
WHERE ramo = 'CAUCION'
