SELECT lead(id) OVER (PARTITION BY id_poliza, id_recibo, vers_recibo ORDER BY id) AS id_proceso, id AS line_id,
    if(id_proceso IS NULL, 'LIVE', 'HIST') AS place, id_poliza, id_recibo, vers_recibo, estado, importe
FROM recibos_lines
WHERE id_poliza <> '' AND id_recibo <> '' AND vers_recibo IS NOT NULL
