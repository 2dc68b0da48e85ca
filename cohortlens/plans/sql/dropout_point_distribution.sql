-- Per sparse cohort: roster students by the last planned session they attended (0 = none).
WITH firsts AS (
  SELECT cohorte, estudiante_id, sesion_num, tipo_asistencia FROM (
    SELECT *, row_number() OVER (PARTITION BY cohorte, estudiante_id, sesion_num
                                 ORDER BY timestamp NULLS LAST, evento_id) AS rn
    FROM sesiones WHERE estudiante_id IS NOT NULL AND sesion_num IS NOT NULL) WHERE rn = 1),
last AS (
  SELECT f.cohorte, f.estudiante_id, max(f.sesion_num) AS u
  FROM firsts f JOIN cohortes c ON c.cohorte = f.cohorte
  WHERE f.tipo_asistencia IN ('EN VIVO', 'GRABACIÓN') AND f.sesion_num BETWEEN 1 AND c.n_sesiones
  GROUP BY 1, 2)
SELECT c.cohorte, coalesce(l.u, 0)::INT AS ultima_sesion, count(*) AS estudiantes
FROM cohortes c CROSS JOIN estudiantes r
LEFT JOIN last l ON l.cohorte = c.cohorte AND l.estudiante_id = r.id
WHERE c.convencion = 'positivos'
GROUP BY 1, 2
