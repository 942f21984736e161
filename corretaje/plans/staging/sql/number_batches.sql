SELECT id, createdate, row_number() OVER (ORDER BY createdate, id) AS row_num,
    (row_num - 1) // 1000 + 1 AS batch_id, ((row_num - 1) % 1000 + 1)::INT AS place_in_batch
FROM lineas_fichero
