WITH ids AS (
    SELECT origen, tax_id, count(*) AS n_rows
    FROM (
        SELECT 'AGENT' AS origen, num_identificacion AS tax_id FROM modificar_mediador
        UNION ALL
        SELECT 'HOLDER', nif_tomador FROM cartera
    )
    WHERE regexp_matches(tax_id, '^[ABCDEFGHJNPQRSUVW]') IS NOT TRUE
    GROUP BY ALL
),
judged AS (
    SELECT *,
        CASE
            WHEN tax_id IS NULL THEN 'NULL'
            WHEN tax_id NOT SIMILAR TO '[0-9KLMXYZ][0-9]{7}[TRWAGMYFPDXBNJZSQVHLCKE]' THEN 'FORMAT'
            WHEN strpos('TRWAGMYFPDXBNJZSQVHLCKE', tax_id[9]) - 1
                = try_cast(translate(tax_id[1:8], 'KLMXYZ', '000012') AS INT) % 23 THEN 'OK'
            ELSE 'CHECK'
        END AS reason
    FROM ids
)
SELECT origen, tax_id, n_rows, reason = 'OK' AS valid, reason FROM judged
