SELECT id, cod_operacion, cod_aval, num_recibo, num_mvto, cod_gravamen, cod_riesgo, tipo_mvto, importe_mvto_riesgo,
    estadoreg, batchname, count(*) OVER copies AS n_copies
FROM movimiento_recibos
WINDOW copies AS (
    PARTITION BY cod_operacion, cod_aval, num_recibo, num_mvto, cod_gravamen, cod_riesgo, tipo_mvto,
        CASE
            WHEN cod_operacion || cod_aval || num_recibo || num_mvto || cod_gravamen || cod_riesgo || tipo_mvto IS NULL
            THEN id
        END
)
QUALIFY row_number() OVER (copies ORDER BY createdate DESC, id DESC) = 1
