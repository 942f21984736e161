WITH marked AS (
    SELECT *, (estadoreg = 'ENV_ORDER' AND tipo_mvto = '13' AND situacion_recibo = '12') IS TRUE AS is_trigger
    FROM movimiento_recibos
),
judged AS (
    SELECT *, is_trigger OR EXISTS (
        FROM marked t
        WHERE t.is_trigger AND t.cod_operacion = r.cod_operacion AND t.num_recibo = r.num_recibo
            AND t.num_mvto = r.num_mvto
    ) AS held
    FROM marked r
)
SELECT id, cod_operacion, num_recibo, num_mvto, estadoreg AS old_estadoreg,
    if(held, 'PTE_EMIS', estadoreg) AS estadoreg, is_trigger, held
FROM judged
