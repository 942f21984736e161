WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
        list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT) AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE
            WHEN n = 0 OR doc_id IS NULL OR regexp_matches(text, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
), marked AS (
    SELECT *, '<P>' || substr(text, 1, low) AS prefix, '<M>' || substr(text, low + 1, high - low) AS middle,
        '<S>' || substr(text, high + 1) AS suffix
    FROM cut
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(if(form = 'plain', text, if(form = 'psm', prefix || suffix, suffix || prefix) || middle)) AS output_sha256,
    sha256(text) AS restored_sha256
FROM marked
