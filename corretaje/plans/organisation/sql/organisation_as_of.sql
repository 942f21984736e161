SELECT positionseq, name, titlename, managerseq, businessunitmap, effectivestartdate, effectiveenddate
FROM live_positions
WHERE effectivestartdate <= DATE '2024-10-31' AND DATE '2024-10-31' < effectiveenddate
