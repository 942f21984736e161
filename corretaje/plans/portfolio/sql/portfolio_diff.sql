SELECT num_poliza, idmodalidad, num_anualidad, fecha_emision, fecha_efecto, fecha_vencimiento, idpais,
    prima_provisional_int, prima_provisional_ext, iddivisa_int, iddivisa_ext, prima_min_int, prima_min_ext,
    cod_mediador, fecha_inicio, nif_tomador, activo
FROM cartera WHERE ramo = 'CREDITO'
EXCEPT
SELECT num_poliza, idmodalidad, num_anualidad, fecha_emision, fecha_efecto, fecha_vencimiento,
    if(idpais BETWEEN 1 AND 52, 116, idpais), prima_provisional_int, prima_provisional_ext,
    iddivisa_mercado_int, iddivisa_mercado_ext, prima_min_mercado_int, prima_min_mercado_ext,
    lpad(idmediador, 4, '0'), fecha_efecto, idfiscal_tomador, 1::SMALLINT
FROM movimiento_polizas WHERE ramo = 'CREDITO'
