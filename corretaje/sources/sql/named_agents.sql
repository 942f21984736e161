-- Agents with the names that reports use.
SELECT *, tipo_mediador AS tipo_agente, cod_mediador AS mediador, subclave AS submediador,
    nom_subclave AS nombre_submediador,
    if(nombre IS NULL, '', nombre || ' ') || apellido_razon_social AS nombre_mediador
FROM modificar_mediador
