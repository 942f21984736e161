WITH RECURSIVE words AS (
    SELECT word, count(*) AS n
    FROM (
        SELECT unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{C0}-\x{FF}]+'
        )) AS word
        FROM documents
    )
    WHERE length(word) >= 5 GROUP BY word HAVING count(*) >= 3
), shortened AS (
    SELECT word, place, substr(word, 1, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS near FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION
    SELECT shortened.word, words.word FROM shortened JOIN words ON rest = words.word
    UNION
    SELECT words.word, shortened.word FROM shortened JOIN words ON rest = words.word
), neighbourhoods AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS best, max(n) AS best_n
    FROM pairs JOIN words ON near = words.word GROUP BY pairs.word
), forms AS (
    SELECT word, if(best_n >= 2 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbourhoods USING (word)
), rooted AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN rooted ON form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN rooted USING (word)
