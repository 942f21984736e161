SELECT DISTINCT salestransactionseq, positionname, if(idproduct = productid, 'EXACT', 'FAMILY') AS fit, idproduct,
    effectivestartdate, effectiveenddate, p_emision, p_renovacion
FROM cs_salestransaction JOIN flat_assignments USING (salestransactionseq)
JOIN plan_comisionamiento USING (positionname)
WHERE idproduct IN (productid, productid[1:3])
    AND effectivestartdate <= compensationdate::DATE AND compensationdate::DATE < effectiveenddate
