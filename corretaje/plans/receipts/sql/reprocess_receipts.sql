WITH queued AS (
    SELECT *, left(cod_operacion, 11) || '-' || cod_aval || '-' || num_recibo AS orderid,
        if(cod_riesgo = 'RE', 2, 1)::BIGINT AS linenumber, num_mvto::BIGINT AS sublinenumber,
        CASE tipo_mvto WHEN '11' THEN 'EMISION' WHEN '13' THEN 'COBRO' WHEN '15' THEN 'ANULACION'
            WHEN '17' THEN 'DEVOLUCION' END AS eventtypeid,
        try_cast(importe_mvto_riesgo AS DECIMAL(25, 10)) AS value, fecha_datos::TIMESTAMP AS compensationdate,
        if(regexp_full_match(cod_operacion[4:11], '[0-9]{8}'), try_cast(cod_operacion[4:11] AS BIGINT), NULL) AS policy
    FROM movimiento_recibos WHERE estadoreg = 'NO_CARTERA'
),
held AS (
    SELECT id, if(cod_mediador <> '0000', cod_mediador || '-' || cod_subclave, NULL) AS positionname,
        (max(p_intermediacion) * 0.01)::DECIMAL(25, 10) AS cuota
    FROM queued q JOIN cartera c ON num_poliza = policy AND fecha_efecto = fecha_efecto_anualidad
    WHERE activo = 1 AND fecha_inicio <= fecha_datos AND if(
        left(cod_operacion, 3) IN ('091', '098'),
        num_fianza = cod_aval,
        num_anualidad = num_periodo AND c.idpais = q.idpais
    )
    GROUP BY ALL
),
checked AS (
    SELECT *,
        CASE
            WHEN orderid IS NULL OR sublinenumber IS NULL OR eventtypeid IS NULL OR value IS NULL
                OR compensationdate IS NULL THEN 'INVALID'
            WHEN id NOT IN (SELECT id FROM held) THEN 'NO_CARTERA'
        END AS failure
    FROM queued
),
judged AS (
    SELECT *,
        CASE
            WHEN failure IS NOT NULL THEN failure
            WHEN id < max(id) OVER (PARTITION BY orderid, linenumber, sublinenumber, eventtypeid, failure) OR EXISTS (
                FROM cs_salestransaction t
                WHERE t.orderid = c.orderid AND t.linenumber = c.linenumber AND t.sublinenumber = c.sublinenumber
                    AND t.eventtypeid = c.eventtypeid
            ) THEN 'DUPLICATE'
            WHEN id IN (SELECT id FROM held WHERE positionname IS NOT NULL) THEN 'ENVIADA'
            ELSE 'SIN MEDIADOR'
        END AS estado
    FROM checked c
)
SELECT judged.id, estado, orderid, linenumber, sublinenumber, eventtypeid, value, compensationdate, positionname, cuota
FROM judged LEFT JOIN held ON held.id = judged.id AND estado = 'ENVIADA' AND positionname IS NOT NULL
