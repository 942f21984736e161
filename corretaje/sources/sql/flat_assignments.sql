-- One row per assignment of a transaction.
SELECT salestransactionseq, a.*
FROM (SELECT salestransactionseq, unnest(assignments) AS a FROM cs_salestransaction)
