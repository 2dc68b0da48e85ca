-- Dense cohorts: share of the students in the logs who fulfilled an item, against fixed rates.
WITH k AS (SELECT *, CASE momento WHEN 0 THEN 2 WHEN 1 THEN 5 WHEN 2 THEN 10 END AS decimos
           FROM cohortes WHERE convencion = 'completo'),
items AS (
  SELECT cohorte, alpha, 'sesion' AS tipo_item, unnest(range(1, greatest(1, n_sesiones * decimos // 10) + 1))::INT AS item_num,
         [0.80, 0.65, 0.55, 0.45, 0.32, 0.30, 0.30, 0.28]::DOUBLE[] AS rates FROM k
  UNION ALL
  SELECT cohorte, alpha, 'trabajo', unnest(range(1, greatest(1, n_trabajos * decimos // 10) + 1))::INT,
         [0.60, 0.40, 0.32, 0.30]::DOUBLE[] FROM k),
e AS (
  SELECT cohorte, estudiante_id, 'sesion' AS tipo_item, sesion_num AS item_num,
         tipo_asistencia IS NOT NULL AND tipo_asistencia <> 'SIN ASISTENCIA' AS ok FROM sesiones_densas
  UNION ALL
  SELECT cohorte, estudiante_id, 'trabajo', trabajo_num, entregado FROM trabajos_densos),
p AS (SELECT cohorte, count(DISTINCT estudiante_id) AS n FROM e GROUP BY 1),
o AS (SELECT cohorte, tipo_item, item_num, count(DISTINCT estudiante_id) AS n FROM e WHERE ok GROUP BY 1, 2, 3),
r AS (
  SELECT i.cohorte, i.tipo_item, i.item_num, coalesce(p.n, 0) AS participantes,
         CASE WHEN rates[i.item_num] IS NOT NULL THEN least(1, greatest(0, alpha * rates[i.item_num])) END AS esperado,
         coalesce(o.n, 0) / p.n::DOUBLE AS observado
  FROM items i LEFT JOIN p ON p.cohorte = i.cohorte
  LEFT JOIN o ON o.cohorte = i.cohorte AND o.tipo_item = i.tipo_item AND o.item_num = i.item_num)
SELECT *, observado - esperado AS diferencia FROM r
