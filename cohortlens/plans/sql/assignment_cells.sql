-- Long assignment grid of cohort 'aurora': 1 when any row exists for the cell.
WITH t AS (SELECT * FROM trabajos WHERE cohorte = 'aurora'),
n AS (SELECT coalesce(max(trabajo_num), 0) AS m FROM t),
c AS (SELECT estudiante_id, trabajo_num, count(*) AS cnt FROM t
      WHERE estudiante_id IS NOT NULL AND trabajo_num IS NOT NULL GROUP BY 1, 2)
SELECT r.id, g.j::INT AS trabajo_num, (CASE WHEN c.cnt > 0 THEN 1 ELSE 0 END)::TINYINT AS entregado,
       coalesce(c.cnt, 0) AS n_filas
FROM estudiantes r CROSS JOIN (SELECT unnest(range(1, m + 1)) AS j FROM n) g
LEFT JOIN c ON c.estudiante_id = r.id AND c.trabajo_num = g.j
