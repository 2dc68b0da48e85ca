-- Events whose number of log rows differs from their number of receipts.
WITH stored AS (
  SELECT 'sesiones' AS log, cohorte, estudiante_id, sesion_num AS item_num, tipo_asistencia,
         CAST(NULL AS BOOLEAN) AS entregado, timestamp, 1 AS l, 0 AS r FROM sesiones
  UNION ALL
  SELECT 'trabajos', cohorte, estudiante_id, trabajo_num, NULL, entregado, timestamp, 1, 0 FROM trabajos
  UNION ALL
  SELECT log, cohorte, estudiante_id, item_num, tipo_asistencia, entregado, timestamp, 0, 1 FROM recepciones)
SELECT log, cohorte, estudiante_id, item_num, tipo_asistencia, entregado, timestamp,
       CAST(sum(l) AS BIGINT) AS filas_log, CAST(sum(r) AS BIGINT) AS filas_recibidas
FROM stored GROUP BY ALL HAVING sum(l) <> sum(r)
