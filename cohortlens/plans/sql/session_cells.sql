-- Long session grid of cohort 'aurora': first status and row count of every roster cell.
WITH s AS (SELECT * FROM sesiones WHERE cohorte = 'aurora'),
n AS (SELECT coalesce(max(sesion_num), 0) AS n FROM s),
firsts AS (
  SELECT estudiante_id, sesion_num, tipo_asistencia, cnt FROM (
    SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY estudiante_id, sesion_num) AS cnt
    FROM s WHERE estudiante_id IS NOT NULL AND sesion_num IS NOT NULL
    WINDOW w AS (PARTITION BY estudiante_id, sesion_num ORDER BY timestamp NULLS LAST, evento_id))
  WHERE rn = 1)
SELECT r.id, g.i::INT AS sesion_num, coalesce(f.tipo_asistencia, 'SIN ASISTENCIA') AS estado,
       coalesce(f.cnt, 0) AS n_filas
FROM estudiantes r CROSS JOIN (SELECT unnest(range(1, n + 1)) AS i FROM n) g
LEFT JOIN firsts f ON f.estudiante_id = r.id AND f.sesion_num = g.i
