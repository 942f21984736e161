SELECT id, CASE n WHEN 0 THEN 'NOT_FOUND' WHEN 1 THEN 'OK' ELSE 'AMBIGUOUS' END AS status, n AS n_candidates,
    if(n = 1, product, NULL) AS productid
FROM txn_lines l,
LATERAL (
    SELECT count(*) AS n, min(p.codigo) AS product
    FROM live_catalog p
    WHERE tipo = 'PRODUCT' AND effectivestartdate <= fecha AND fecha < effectiveenddate AND starts_with(p.codigo, ramo)
        AND coalesce(genericattribute1, '') = confon AND coalesce(genericattribute2, '') = conplan
        AND coalesce(genericattribute3, '') = cosubp
)
