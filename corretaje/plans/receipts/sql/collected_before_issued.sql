SELECT id, fecha_datos, cod_operacion, cod_aval, num_recibo, num_mvto, tipo_mvto, nombre_empresa,
    importe_mvto_riesgo, estadoreg
FROM movimiento_recibos
WHERE estadoreg = 'ENV_ORDER' AND tipo_mvto = '13' AND situacion_recibo = '12'
