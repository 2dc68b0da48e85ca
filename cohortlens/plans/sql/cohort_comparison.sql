-- Per calendar cohort: log volumes in its convention and the active share of the roster.
WITH ev AS (
  SELECT cohorte, 'positivos' AS conv, 's' AS tipo, estudiante_id, true AS pos FROM sesiones
  UNION ALL SELECT cohorte, 'positivos', 't', estudiante_id, true FROM trabajos
  UNION ALL SELECT cohorte, 'completo', 's', estudiante_id,
                   tipo_asistencia IS NOT NULL AND tipo_asistencia <> 'SIN ASISTENCIA' FROM sesiones_densas
  UNION ALL SELECT cohorte, 'completo', 't', estudiante_id, coalesce(entregado, false) FROM trabajos_densos),
x AS (
  SELECT c.cohorte, c.convencion,
    (SELECT count(*) FROM ev WHERE ev.cohorte = c.cohorte AND ev.conv = c.convencion AND ev.tipo = 's') AS filas_sesiones,
    (SELECT count(*) FROM ev WHERE ev.cohorte = c.cohorte AND ev.conv = c.convencion AND ev.tipo = 't') AS filas_trabajos,
    (SELECT count(DISTINCT estudiante_id) FROM ev WHERE ev.cohorte = c.cohorte AND ev.conv = c.convencion
       AND ev.pos AND ev.estudiante_id IN (SELECT id FROM estudiantes)) AS estudiantes_activos
  FROM cohortes c)
SELECT cohorte, convencion, filas_sesiones, filas_trabajos, estudiantes_activos,
       estudiantes_activos / (SELECT count(*) FROM estudiantes)::DOUBLE AS cuota_activa
FROM x
