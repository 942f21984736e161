WITH ids AS (
    SELECT origen, tax_id, count(*) AS n_rows
    FROM (
        SELECT 'AGENT' AS origen, num_identificacion AS tax_id FROM modificar_mediador
        UNION ALL
        SELECT 'HOLDER', nif_tomador FROM cartera
    )
    WHERE regexp_matches(tax_id, '^[ABCDEFGHJNPQRSUVW]')
    GROUP BY ALL
),
weighted AS (SELECT *, [try_cast(tax_id[i + 1] AS INT) * (1 + i % 2) FOR i IN range(1, 8)] AS products FROM ids),
controlled AS (SELECT *, ((100 - list_sum([p // 10 + p % 10 FOR p IN products])) % 10)::INT AS control FROM weighted),
judged AS (
    SELECT *, tax_id[9] = control::VARCHAR AS has_digit, tax_id[9] = 'JABCDEFGHI'[control + 1] AS has_letter,
        CASE
            WHEN tax_id NOT SIMILAR TO '.[0-9]{7}[A-J0-9]' THEN 'FORMAT'
            WHEN contains('NPQRSW', tax_id[1]) OR has_digit THEN 'OK'
            WHEN has_letter AND (NOT contains('ABEH', tax_id[1]) OR tax_id[2:3] = '00') THEN 'OK'
            ELSE 'CHECK'
        END AS reason
    FROM controlled
)
SELECT origen, tax_id, n_rows, reason = 'OK' AS valid,
    reason = 'OK' AND (has_letter OR NOT contains('NPQRSW', tax_id[1])) AS valid_strict, reason
FROM judged
