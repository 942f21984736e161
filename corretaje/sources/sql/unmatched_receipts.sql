-- The receipts that found no portfolio row, with their policy and whether they are for a bond.
SELECT *,
    if(cod_operacion[4:11] SIMILAR TO '[0-9]{8}', try_cast(cod_operacion[4:11] AS BIGINT), NULL) AS num_poliza,
    cod_operacion IS NULL OR cod_operacion[1:3] IN ('091', '098') AS is_bond
FROM movimiento_recibos
WHERE estadoreg = 'NO_CARTERA'
