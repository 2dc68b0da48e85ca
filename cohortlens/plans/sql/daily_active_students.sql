-- Per cohort and day: distinct active students and rows over both sparse logs.
SELECT cohorte, CAST(timestamp AS DATE) AS dia, count(DISTINCT estudiante_id) AS estudiantes_activos,
       count(*) AS filas
FROM (SELECT cohorte, estudiante_id, timestamp FROM sesiones
      UNION ALL SELECT cohorte, estudiante_id, timestamp FROM trabajos)
WHERE timestamp IS NOT NULL GROUP BY 1, 2
