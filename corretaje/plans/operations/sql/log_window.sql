SELECT id, fecha_hora, id_proceso, proceso, nivel, texto
FROM registro_procesos
WHERE tipo = 'LOG' AND fecha_hora >= TIMESTAMP '2024-07-15 12:00:00'
    AND texto LIKE '%_MVREC_%' AND texto NOT LIKE '%Insertados%'
