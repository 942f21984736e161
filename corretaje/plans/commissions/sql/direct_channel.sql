SELECT salestransactionseq, cia, sucursal, divisa, '0000' AS mediador, '0000' AS submediador, modalidad, num_poliza,
    num_recibo, anualidad, num_fianza, replace(tomador, ',', ';') AS tomador, fec_efecanua, fec_emisrec, fec_cobro,
    tpo_prima, cod_riesgo, ambito, imp_total, fechadatos AS fecha_datos, batchname AS fichero_carga
FROM named_sales
ANTI JOIN (FROM cs_salestransaction WHERE estado = 'ENVIADA') USING (orderid, linenumber, sublinenumber)
WHERE estado = 'SIN MEDIADOR'
