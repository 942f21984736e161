SELECT id_cuota, positionname, importe, fecha_pago, fecha_pago_real, estado
FROM cuotas_lines
WHERE id_cuota IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY id_cuota) AND estado = 'PENDIENTE' AND fecha_pago < DATE '2024-02-01'
