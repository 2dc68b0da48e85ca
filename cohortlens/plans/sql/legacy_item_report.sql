-- Dense cohorts: attended rows per session and delivered rows per assignment, with roster shares.
WITH c AS (
  SELECT cohorte, 'sesion' AS tipo_item, sesion_num AS item_num, count(*) AS cnt FROM sesiones_densas
  WHERE tipo_asistencia <> 'SIN ASISTENCIA' GROUP BY 1, 3
  UNION ALL
  SELECT cohorte, 'trabajo', trabajo_num, count(*) FILTER (WHERE entregado) FROM trabajos_densos GROUP BY 1, 3)
SELECT c.*, CASE WHEN n > 0 THEN ((2000 * cnt + n) // (2 * n)) / 10.0::DOUBLE END AS pct
FROM c, (SELECT count(*) AS n FROM estudiantes)
