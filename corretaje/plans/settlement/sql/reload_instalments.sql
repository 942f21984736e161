SELECT id_cuota, positionname, importe, fecha_pago, fecha_pago_real, l.estado AS old_estado,
    if(fecha_pago_real = DATE '2023-09-30', 'PTE_PAGO', l.estado) AS estado,
    (l.estado = 'PENDIENTE' AND fecha_pago < DATE '2024-02-01') IS TRUE AS overdue
FROM cuotas_lines l
WHERE id_cuota IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY id_cuota)
