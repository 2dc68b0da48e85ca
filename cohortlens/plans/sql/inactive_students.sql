-- Roster students with no row in either log, per sparse cohort.
SELECT c.cohorte, r.id, r.email
FROM cohortes c CROSS JOIN estudiantes r
WHERE c.convencion = 'positivos'
  AND NOT EXISTS (SELECT 1 FROM sesiones s WHERE s.cohorte = c.cohorte AND s.estudiante_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM trabajos t WHERE t.cohorte = c.cohorte AND t.estudiante_id = r.id)
