-- Per sparse cohort and roster student: score at 2025-10-20 and 2025-11-17 with planned totals, and the change.
WITH k AS (SELECT TIMESTAMP '2025-10-20 00:00:00' AS corte, 'antes' AS cual
           UNION ALL SELECT TIMESTAMP '2025-11-17 00:00:00', 'despues'),
firsts AS (
  SELECT k.cual, s.cohorte, s.estudiante_id, s.sesion_num, s.tipo_asistencia,
         row_number() OVER (PARTITION BY k.cual, s.cohorte, s.estudiante_id, s.sesion_num
                            ORDER BY s.timestamp, s.evento_id) AS rn
  FROM sesiones s JOIN k ON s.timestamp < k.corte
  WHERE s.estudiante_id IS NOT NULL AND s.sesion_num IS NOT NULL),
att AS (SELECT f.cual, f.cohorte, f.estudiante_id AS id, count(*) AS a FROM firsts f
        JOIN cohortes c ON c.cohorte = f.cohorte
        WHERE f.rn = 1 AND f.tipo_asistencia IN ('EN VIVO', 'GRABACIÓN') AND f.sesion_num BETWEEN 1 AND c.n_sesiones
        GROUP BY 1, 2, 3),
del AS (SELECT k.cual, t.cohorte, t.estudiante_id AS id, count(DISTINCT t.trabajo_num) AS d
        FROM trabajos t JOIN k ON t.timestamp < k.corte JOIN cohortes c ON c.cohorte = t.cohorte
        WHERE t.trabajo_num BETWEEN 1 AND c.n_trabajos GROUP BY 1, 2, 3),
sc AS (
  SELECT c.cohorte, r.id, k.cual,
         least(CASE WHEN c.n_sesiones > 0 THEN coalesce(att.a, 0) / c.n_sesiones::DOUBLE ELSE 0.0 END, 1.0) * 40.0
         + least(CASE WHEN c.n_trabajos > 0 THEN coalesce(del.d, 0) / c.n_trabajos::DOUBLE ELSE 0.0 END, 1.0) * 50.0
         + r.encuesta_inicial * 5.0 + r.encuesta_final * 5.0 AS puntaje
  FROM cohortes c CROSS JOIN estudiantes r CROSS JOIN k
  LEFT JOIN att ON att.cohorte = c.cohorte AND att.id = r.id AND att.cual = k.cual
  LEFT JOIN del ON del.cohorte = c.cohorte AND del.id = r.id AND del.cual = k.cual
  WHERE c.convencion = 'positivos')
SELECT a.cohorte, a.id, a.puntaje AS puntaje_antes, b.puntaje AS puntaje_despues, b.puntaje - a.puntaje AS cambio
FROM sc a JOIN sc b ON a.cohorte = b.cohorte AND a.id = b.id AND a.cual = 'antes' AND b.cual = 'despues'
