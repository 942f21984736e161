WITH audited AS (
    SELECT creditseq, tpo_comision = 'EMI' AS is_new, round(c.genericnumber1, 4)::DECIMAL(20, 4) AS applied_rate,
        (SELECT min(positionname) FROM modificar_mediador m WHERE m.positionseq = c.positionseq) AS positionname,
        productid, compensationdate::DATE AS sold_on, t.genericnumber3 AS policy_year,
        if(t.genericattribute1 SIMILAR TO '[0-9]{1,18}', try_cast(t.genericattribute1 AS BIGINT), NULL) AS policy,
        CASE
            WHEN t.genericattribute5 IS NULL THEN 0
            WHEN t.genericattribute5 SIMILAR TO '[0-9]{1,18}' THEN try_cast(t.genericattribute5 AS BIGINT)
        END AS bond
    FROM commission_credits c JOIN cs_salestransaction t USING (salestransactionseq)
),
tiers AS (
    SELECT *,
        (
            SELECT max(if(is_new, p_especial_emision, p_especial_renovacion)) FROM cartera
            WHERE cod_mediador || '-' || cod_subclave = a.positionname
                AND num_poliza = policy AND num_anualidad = policy_year AND num_fianza = bond
        ) AS special,
        (
            SELECT if(is_new, p_emision, p_renovacion) AS rate FROM plan_comisionamiento p
            WHERE p.positionname = a.positionname AND idproduct IN (productid, productid[1:3]) AND rate IS NOT NULL
                AND effectivestartdate <= sold_on AND sold_on < effectiveenddate
            ORDER BY idproduct = productid DESC, effectivestartdate DESC, rate DESC LIMIT 1
        ) AS planned,
        (
            SELECT max(if(is_new, p_emision, p_renovacion)) FROM live_catalog
            WHERE tipo = 'TARIFF' AND codigo = productid
        ) AS tariff
    FROM audited a WHERE positionname IS NOT NULL
)
SELECT creditseq, positionname, applied_rate, coalesce(special, planned, tariff) AS expected_rate,
    CASE
        WHEN special IS NOT NULL THEN 'SPECIAL'
        WHEN planned IS NOT NULL THEN 'PLAN'
        WHEN tariff IS NOT NULL THEN 'DEFAULT'
        ELSE 'NONE'
    END AS rate_source,
    (applied_rate <> expected_rate) IS TRUE AS differs
FROM tiers
