-- Sparse cohorts: students, active students and mean score over planned items, by intake answer.
WITH k AS (SELECT * FROM cohortes WHERE convencion = 'positivos'),
f AS (SELECT cohorte, estudiante_id, sesion_num, tipo_asistencia FROM sesiones
      QUALIFY row_number() OVER (PARTITION BY cohorte, estudiante_id, sesion_num
                                 ORDER BY timestamp NULLS LAST, evento_id) = 1),
s AS (SELECT k.cohorte, f.estudiante_id AS id, count(*) AS n FROM f JOIN k ON k.cohorte = f.cohorte
      WHERE sesion_num BETWEEN 1 AND n_sesiones AND tipo_asistencia IN ('EN VIVO', 'GRABACIÓN') GROUP BY 1, 2),
t AS (SELECT k.cohorte, w.estudiante_id AS id, count(DISTINCT trabajo_num) AS n FROM trabajos w
      JOIN k ON k.cohorte = w.cohorte WHERE trabajo_num BETWEEN 1 AND n_trabajos GROUP BY 1, 2),
a AS (SELECT cohorte, estudiante_id AS id FROM sesiones UNION SELECT cohorte, estudiante_id FROM trabajos),
r AS (
  SELECT k.cohorte, e.pregunta_1, e.pregunta_3, a.id IS NOT NULL AS activo,
         CASE WHEN n_sesiones > 0 THEN coalesce(s.n, 0) / n_sesiones::DOUBLE ELSE 0 END * 40
         + CASE WHEN n_trabajos > 0 THEN coalesce(t.n, 0) / n_trabajos::DOUBLE ELSE 0 END * 50
         + e.encuesta_inicial * 5 + e.encuesta_final * 5 AS puntaje
  FROM k CROSS JOIN estudiantes e
  LEFT JOIN s ON s.cohorte = k.cohorte AND s.id = e.id
  LEFT JOIN t ON t.cohorte = k.cohorte AND t.id = e.id
  LEFT JOIN a ON a.cohorte = k.cohorte AND a.id = e.id),
q AS (SELECT cohorte, 'pregunta_1' AS pregunta, pregunta_1::VARCHAR AS respuesta, activo, puntaje FROM r
      UNION ALL SELECT cohorte, 'pregunta_3', pregunta_3::VARCHAR, activo, puntaje FROM r)
SELECT cohorte, pregunta, respuesta, count(*) AS estudiantes, count(*) FILTER (WHERE activo) AS activos,
       avg(puntaje) AS puntaje_medio
FROM q GROUP BY 1, 2, 3
