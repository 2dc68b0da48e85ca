-- Per sparse cohort and planned item: observed participation against the expected decaying curve.
WITH firsts AS (
  SELECT cohorte, estudiante_id, sesion_num, tipo_asistencia FROM (
    SELECT *, row_number() OVER (PARTITION BY cohorte, estudiante_id, sesion_num
                                 ORDER BY timestamp NULLS LAST, evento_id) AS rn
    FROM sesiones WHERE estudiante_id IN (SELECT id FROM estudiantes) AND sesion_num IS NOT NULL) WHERE rn = 1),
obs AS (
  SELECT cohorte, 'sesion' AS tipo_item, sesion_num AS item_num, count(*) AS c FROM firsts
  WHERE tipo_asistencia IN ('EN VIVO', 'GRABACIÓN') GROUP BY 1, 2, 3
  UNION ALL
  SELECT cohorte, 'trabajo', trabajo_num, count(DISTINCT estudiante_id) FROM trabajos
  WHERE estudiante_id IN (SELECT id FROM estudiantes) GROUP BY 1, 2, 3),
items AS (
  SELECT cohorte, alpha, 'sesion' AS tipo_item, n_sesiones AS n, 0.80 AS s0, 0.27 AS s1,
         unnest(range(1, n_sesiones + 1))::INT AS item_num FROM cohortes WHERE convencion = 'positivos'
  UNION ALL
  SELECT cohorte, alpha, 'trabajo', n_trabajos, 0.60, 0.28, unnest(range(1, n_trabajos + 1))::INT
  FROM cohortes WHERE convencion = 'positivos'),
e AS (SELECT *, CASE WHEN n = 1 THEN s0::DOUBLE
                     ELSE round(s1 + (s0 - s1) * exp(-3.0 * (item_num - 1) / (n - 1)::DOUBLE), 4) END AS base
      FROM items)
SELECT e.cohorte, e.tipo_item, e.item_num, least(1.0, greatest(0.0, e.alpha * e.base)) AS esperado,
       coalesce(o.c, 0) / (SELECT count(*) FROM estudiantes)::DOUBLE AS observado,
       coalesce(o.c, 0) / (SELECT count(*) FROM estudiantes)::DOUBLE
         - least(1.0, greatest(0.0, e.alpha * e.base)) AS diferencia
FROM e LEFT JOIN obs o ON o.cohorte = e.cohorte AND o.tipo_item = e.tipo_item AND o.item_num = e.item_num
