WITH judged AS (
    SELECT positionseq, iban, replace(replace(iban, ' ', ''), '-', '') AS c,
        CASE
            WHEN c IS NULL THEN 'NULL'
            WHEN c NOT SIMILAR TO '[A-Z]{2}[0-9]{22}' THEN 'FORMAT'
            WHEN try_cast(c[3:4] AS INT)
                = 98 - try_cast(concat(c[5:], ascii(c[1]) - 55, ascii(c[2]) - 55, '00') AS HUGEINT) % 97 THEN 'OK'
            ELSE 'CHECK'
        END AS reason
    FROM modificar_mediador
)
SELECT positionseq, iban, c AS clean_iban, reason = 'OK' AS valid, reason = 'OK' AND c[3] <> '0' AS valid_legacy, reason
FROM judged
