SELECT i.iddoc, i.sociedad, p.name AS periodo, i.concepto, i.importe AS importe_total, i.positionname AS mediador,
    i.nombre_mediador AS nombre, if(i.businessunitname = 'Spain', 'España', i.businessunitname) AS pais, l.idlinea,
    l.importe AS importe_detalle, l.cod_operacion, l.cod_aval, l.num_recibo, l.linenumber AS riesgo, l.productid,
    l.eventtypeid
FROM liquidaciones i
JOIN live_catalog p ON p.tipo = 'PERIOD' AND p.seq = i.periodseq
JOIN liquidaciones l ON l.tipo = 'DETALLE_RECIBO' AND l.iddoc = i.iddoc
WHERE i.tipo = 'RECIBO'
