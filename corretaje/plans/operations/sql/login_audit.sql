SELECT row_number() OVER (ORDER BY fecha_hora, id)::INT AS place, id, fecha_hora, eventtype, userid
FROM registro_procesos
WHERE tipo = 'AUDIT' AND fecha_hora > TIMESTAMP '2023-11-15 12:30:00'
    AND eventtype IN ('Login', 'Logout') AND userid <> 'ADMIN_PORTAL'
QUALIFY place <= 100
