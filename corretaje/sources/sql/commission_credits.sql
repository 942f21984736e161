-- The credits that are commissions on premiums, with their kind and their amount in cents.
SELECT *,
    if(name LIKE 'CD_%_Comision_Emision%', 'EMI', 'REN') AS tpo_comision,
    round(genericnumber3, 2)::DECIMAL(18, 2) AS amount
FROM cs_credit
WHERE name LIKE 'CD_%_Comision_Emision%' OR name LIKE 'CD_%_Comision_Renovacion%'
