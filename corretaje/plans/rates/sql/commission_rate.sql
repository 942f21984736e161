WITH covers AS (SELECT *, cod_mediador || '-' || cod_subclave AS positionname FROM cartera)
SELECT c.ramo, num_poliza, num_anualidad, num_fianza, c.idproduct, c.positionname, fecha_efecto,
    coalesce(p_especial_emision, plan.emision, tariff.emision) AS rate_emision,
    CASE
        WHEN p_especial_emision IS NOT NULL THEN 'SPECIAL'
        WHEN plan.emision IS NOT NULL THEN 'PLAN'
        WHEN tariff.emision IS NOT NULL THEN 'DEFAULT'
        ELSE 'NONE'
    END AS source_emision,
    coalesce(p_especial_renovacion, plan.renovacion, tariff.renovacion) AS rate_renovacion,
    CASE
        WHEN p_especial_renovacion IS NOT NULL THEN 'SPECIAL'
        WHEN plan.renovacion IS NOT NULL THEN 'PLAN'
        WHEN tariff.renovacion IS NOT NULL THEN 'DEFAULT'
        ELSE 'NONE'
    END AS source_renovacion
FROM covers c,
LATERAL (
    SELECT
        last(p_emision ORDER BY p.idproduct = c.idproduct, effectivestartdate, p_emision)
            FILTER (p_emision IS NOT NULL) AS emision,
        last(p_renovacion ORDER BY p.idproduct = c.idproduct, effectivestartdate, p_renovacion)
            FILTER (p_renovacion IS NOT NULL) AS renovacion
    FROM plan_comisionamiento p
    WHERE p.positionname = c.positionname AND p.idproduct IN (c.idproduct, c.idproduct[1:3])
        AND effectivestartdate <= fecha_efecto AND fecha_efecto < effectiveenddate
) plan,
LATERAL (
    SELECT max(p_emision) AS emision, max(p_renovacion) AS renovacion
    FROM live_catalog WHERE tipo = 'TARIFF' AND codigo = c.idproduct
) tariff
