SELECT iddoc, p.name AS periodo, concepto, importe, moneda, estado, positionname AS mediador, nombre_mediador AS nombre,
    num_identificacion, if(businessunitname = 'Spain', 'España', businessunitname) AS pais, sociedad
FROM liquidaciones i JOIN live_catalog p ON p.tipo = 'PERIOD' AND p.seq = i.periodseq
WHERE i.tipo = 'RECIBO'
