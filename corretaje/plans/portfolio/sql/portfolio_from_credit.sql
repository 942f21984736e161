SELECT ramo,
    (
        SELECT min(codigo) FROM live_catalog t
        WHERE tipo = 'TARIFF' AND t.idmodalidad = m.idmodalidad AND t.idsubmodalidad = '0' AND t.idpais = m.country
    ) AS idproduct,
    num_poliza, idmodalidad, NULL::VARCHAR AS idsubmodalidad, 0::BIGINT AS num_fianza, NULL::VARCHAR AS num_expediente,
    NULL::VARCHAR AS num_aval_host, num_anualidad, fecha_emision, fecha_efecto, fecha_vencimiento, country AS idpais,
    prima_provisional_int, prima_provisional_ext, iddivisa_mercado_int AS iddivisa_int,
    iddivisa_mercado_ext AS iddivisa_ext, NULL::VARCHAR AS iddivisa_cobertura, prima_min_mercado_int AS prima_min_int,
    prima_min_mercado_ext AS prima_min_ext, lpad(idmediador, 4, '0') AS cod_mediador,
    lpad(idsubclave, 4, '0') AS cod_subclave, (porc_intermediacion * 100)::DECIMAL(9, 4) AS p_intermediacion,
    fecha_efecto AS fecha_inicio, fecha_fin, NULL::DECIMAL(9, 4) AS p_especial_emision,
    NULL::DECIMAL(9, 4) AS p_especial_renovacion, idfiscal_tomador AS nif_tomador, '' AS nombre_tomador,
    NULL::DATE AS fecha_efecto_traspaso, 1::SMALLINT AS mediador_principal_cic, 1::SMALLINT AS activo,
    TIMESTAMP '2024-11-05' AS createdate, TIMESTAMP '2024-11-05' AS modif_date, 'MANUAL' AS modif_user,
    batchname AS modif_source
FROM (SELECT *, if(idpais BETWEEN 1 AND 52, 116, idpais) AS country FROM movimiento_polizas WHERE ramo = 'CREDITO') m
