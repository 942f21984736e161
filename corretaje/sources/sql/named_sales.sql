-- Transactions with their slots under the names that reports use.
SELECT salestransactionseq, orderid, linenumber, sublinenumber, productid, estado, batchname, orderid[1:3] AS modalidad,
    round(value, 2)::DECIMAL(18, 2) AS imp_total, compensationdate::DATE AS fechadatos,
    genericattribute1 AS num_poliza, genericattribute2 AS num_recibo, genericattribute3 AS estado_txn_recibo,
    genericattribute5 AS num_fianza, genericattribute9 AS tipo_mvto, genericattribute10 AS id_situacion,
    genericattribute11 AS cia, genericattribute12 AS sucursal, genericattribute15 AS tomador,
    genericattribute16 AS divisa, genericattribute18 AS tpo_prima, genericattribute20 AS cod_riesgo,
    genericattribute21 AS ambito, trunc(genericnumber3)::BIGINT AS anualidad,
    genericdate1::DATE AS fec_emisrec, genericdate2::DATE AS fec_cobro,
    genericdate5::DATE AS fec_efecanua, genericdate6::DATE AS fec_cobro_situacion
FROM cs_salestransaction
