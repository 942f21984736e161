WITH titled AS (
    SELECT *, EXISTS (FROM live_catalog WHERE tipo = 'BUSINESSUNIT' AND mask = 1 AND name = unidad) AS applies
    FROM txn_lines
),
asked AS (
    SELECT *, if(applies AND cod_agencia <> 'NULL', 'TTL_AS_AGENCIA_SOCIEDAD_MEDIACION', NULL) AS title2,
        if(applies AND cod_sociedad <> 'NULL', 'TTL_SM_SOCIEDAD_MEDIACION', NULL) AS title3
    FROM titled
),
found AS (
    SELECT *,
        (
            SELECT if(count(*) = 1, min(name), NULL) FROM live_positions
            WHERE titlename = title2 AND genericattribute1 = cod_agencia
                AND effectivestartdate <= fecha AND fecha < effectiveenddate
        ) AS manager2,
        (
            SELECT if(count(*) = 1, min(name), NULL) FROM live_positions
            WHERE titlename = title3 AND genericattribute1 = cod_sociedad
                AND effectivestartdate <= fecha AND fecha < effectiveenddate
        ) AS manager3
    FROM asked
)
SELECT id,
    CASE
        WHEN NOT applies THEN 'SKIPPED'
        WHEN (title2 IS NOT NULL AND manager2 IS NULL) OR (title3 IS NOT NULL AND manager3 IS NULL) THEN 'ERROR'
        ELSE 'OK'
    END AS status,
    manager2, title2, manager3, title3
FROM found
