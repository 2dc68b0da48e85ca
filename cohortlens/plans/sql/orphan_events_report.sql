-- Events whose student key is not on the roster, per log, cohort and key.
SELECT log, cohorte, estudiante_id, count(*) AS filas, min(timestamp) AS primera, max(timestamp) AS ultima
FROM (SELECT 'sesiones' AS log, cohorte, estudiante_id, timestamp FROM sesiones
      UNION ALL SELECT 'trabajos', cohorte, estudiante_id, timestamp FROM trabajos) e
WHERE estudiante_id IS NOT NULL AND estudiante_id NOT IN (SELECT id FROM estudiantes)
GROUP BY 1, 2, 3
