WITH runs AS (
    SELECT periodseq, fecha_hora AS t, runparameters AS p
    FROM registro_procesos
    WHERE tipo = 'RUN' AND command = 'PipelineRun' AND status = 'Successful' AND periodseq IS NOT NULL
),
finalized AS (
    SELECT *,
        coalesce(min(t) FILTER (contains(p, '[Sequence]Finalize')) OVER w, TIMESTAMP '2024-11-05') AS finalize_time,
        coalesce(max(t) FILTER (contains(p, '[Sequence]Finalize')) OVER w, TIMESTAMP '2024-11-05') AS last_finalize
    FROM runs WINDOW w AS (PARTITION BY periodseq)
),
posted AS (
    SELECT *, max(t) FILTER (contains(p, '[Sequence]Post') AND t < finalize_time) OVER w AS post_time,
        max(t) FILTER (contains(p, '[Sequence]Post') AND t < last_finalize) OVER w AS last_post
    FROM finalized WINDOW w AS (PARTITION BY periodseq)
)
SELECT periodseq, finalize_time, post_time, max(t) FILTER (p LIKE '%[Sequence]%Pay%' AND t < post_time) AS pay_time,
    max(t) FILTER (contains(p, '[Sequence]CompensateAndPay') AND t < last_post) AS pay_time_last_finalize
FROM posted
GROUP BY periodseq, finalize_time, post_time
