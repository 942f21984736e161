-- One step per event. A chain has no state until it starts.
WITH RECURSIVE events AS (
    SELECT cadena, 'ODL' || raiz AS file, estado, fecha_hora,
        row_number() OVER (PARTITION BY cadena ORDER BY fecha_hora, id) AS step
    FROM registro_procesos
    WHERE tipo = 'CONTROL' AND cadena IS NOT NULL AND raiz IS NOT NULL AND estado IS NOT NULL
),
replay(cadena, step, state, num_fich, fich_proc, fec_modif, n_ignored) AS (
    SELECT DISTINCT cadena, 0::BIGINT, NULL::INT, 0, '', NULL::TIMESTAMP, 0::BIGINT FROM events
    UNION ALL
    SELECT cadena, next_step,
        CASE effect
            WHEN 'ignore' THEN state WHEN 'repeat' THEN 3 WHEN 'add' THEN if(num_fich = 4, 2, 1) ELSE estado
        END,
        num_fich + if(effect IN ('start', 'add'), 1, 0),
        CASE effect WHEN 'start' THEN file WHEN 'add' THEN fich_proc || '_' || file ELSE fich_proc END,
        if(effect = 'ignore', fec_modif, fecha_hora), n_ignored + if(effect = 'ignore', 1, 0)
    FROM (
        SELECT r.*, e.step AS next_step, file, estado, fecha_hora,
            CASE
                WHEN state IS NULL THEN if(estado IN (1, 3), 'start', 'ignore')
                WHEN estado < state THEN 'ignore'
                WHEN state = 1 THEN if(contains(fich_proc, file), 'repeat', 'add')
                ELSE 'set'
            END AS effect
        FROM replay r JOIN events e ON e.cadena = r.cadena AND e.step = r.step + 1
    )
)
SELECT 'ODL_' || cadena AS cadena, state AS estado, num_fich, fich_proc, fec_modif, n_ignored
FROM replay
WHERE state IS NOT NULL
QUALIFY step = max(step) OVER (PARTITION BY replay.cadena)
