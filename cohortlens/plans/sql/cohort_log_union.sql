-- All cohorts' events in one table: sparse logs as they are, dense logs reduced to positive events.
WITH keep AS (
  SELECT cohorte, 'positivos' AS conv FROM sesiones INTERSECT SELECT cohorte, 'positivos' FROM trabajos
  UNION ALL
  (SELECT cohorte, 'completo' FROM sesiones_densas INTERSECT SELECT cohorte, 'completo' FROM trabajos_densos))
SELECT cohorte, 'sesion' AS tipo_item, evento_id, estudiante_id, sesion_num AS item_num, tipo_asistencia,
       NULL::BOOLEAN AS entregado, timestamp
FROM sesiones WHERE (cohorte, 'positivos') IN (SELECT (cohorte, conv) FROM keep)
UNION ALL
SELECT cohorte, 'trabajo', evento_id, estudiante_id, trabajo_num, NULL, entregado, timestamp
FROM trabajos WHERE (cohorte, 'positivos') IN (SELECT (cohorte, conv) FROM keep)
UNION ALL
SELECT cohorte, 'sesion', evento_id, estudiante_id, sesion_num, tipo_asistencia, NULL, timestamp
FROM sesiones_densas WHERE tipo_asistencia IS NOT NULL AND tipo_asistencia <> 'SIN ASISTENCIA'
  AND (cohorte, 'completo') IN (SELECT (cohorte, conv) FROM keep)
UNION ALL
SELECT cohorte, 'trabajo', evento_id, estudiante_id, trabajo_num, NULL, entregado, timestamp
FROM trabajos_densos WHERE entregado AND (cohorte, 'completo') IN (SELECT (cohorte, conv) FROM keep)
