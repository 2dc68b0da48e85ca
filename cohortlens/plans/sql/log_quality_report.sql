-- Per cohort and sparse log: counts of each kind of dirty row.
WITH r AS (
  SELECT 'sesiones' AS log, cohorte, evento_id, estudiante_id, sesion_num AS item, timestamp,
         coalesce(tipo_asistencia IN ('EN VIVO', 'GRABACIÓN'), false) AS valido FROM sesiones
  UNION ALL
  SELECT 'trabajos', cohorte, evento_id, estudiante_id, trabajo_num, timestamp,
         coalesce(entregado, false) FROM trabajos),
j AS (SELECT r.*, CASE WHEN r.log = 'sesiones' THEN c.n_sesiones ELSE c.n_trabajos END AS total
      FROM r LEFT JOIN cohortes c ON c.cohorte = r.cohorte),
resent AS (SELECT log, cohorte, count(*) AS celdas FROM (
             SELECT log, cohorte, estudiante_id, item FROM j
             WHERE estudiante_id IS NOT NULL AND item IS NOT NULL
             GROUP BY ALL HAVING count(DISTINCT evento_id) > 1) GROUP BY ALL),
a AS (SELECT cohorte, log, count(*) AS filas, count(*) - count(DISTINCT evento_id) AS filas_repetidas,
        count(*) FILTER (WHERE estudiante_id IS NULL) AS estudiante_nulo,
        count(*) FILTER (WHERE estudiante_id IS NOT NULL
                         AND estudiante_id NOT IN (SELECT id FROM estudiantes)) AS estudiante_desconocido,
        count(*) FILTER (WHERE item IS NULL) AS item_nulo,
        count(*) FILTER (WHERE item IS NOT NULL AND (total IS NULL OR item < 1 OR item > total)) AS item_fuera_de_rango,
        count(*) FILTER (WHERE timestamp IS NULL) AS timestamp_nulo,
        count(*) FILTER (WHERE NOT valido) AS estado_invalido
      FROM j GROUP BY 1, 2)
SELECT a.cohorte, a.log, a.filas, a.filas_repetidas, coalesce(resent.celdas, 0) AS celdas_reenviadas,
       a.estudiante_nulo, a.estudiante_desconocido, a.item_nulo, a.item_fuera_de_rango,
       a.timestamp_nulo, a.estado_invalido
FROM a LEFT JOIN resent ON resent.cohorte = a.cohorte AND resent.log = a.log
