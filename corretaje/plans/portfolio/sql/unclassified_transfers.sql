WITH transfers AS (
    SELECT DISTINCT idpais, lpad(idmodalidad::VARCHAR, 3, '0') AS modalidad, lpad(num_poliza::VARCHAR, 8, '0')
        AS poliza,
        num_pol_o, fecha_traspaso_pol_o, desc_sit_pol_o
    FROM movimiento_polizas
    WHERE ramo = 'CREDITO' AND replace(fecha_traspaso_pol_o, ' ', '') <> ''
        AND desc_sit_pol_o IN ('FINALIZADO', 'CONFIRMADO')
),
classified AS (SELECT string_split(linea, ';') AS f FROM lineas_fichero WHERE tipo = 'CLASIF' AND linea IS NOT NULL)
SELECT * FROM transfers
WHERE NOT EXISTS (FROM classified WHERE (f[1] = modalidad AND f[2] = poliza) IS NOT FALSE)
