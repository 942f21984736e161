SELECT *, row_number() OVER (ORDER BY createdate, id) AS row_num
FROM lineas_fichero
ORDER BY row_num
LIMIT 1000
