-- Per sparse cohort and session i < N: attendees of i and how many of them attend i + 1.
WITH firsts AS (
  SELECT cohorte, estudiante_id, sesion_num, tipo_asistencia FROM (
    SELECT *, row_number() OVER (PARTITION BY cohorte, estudiante_id, sesion_num
                                 ORDER BY timestamp NULLS LAST, evento_id) AS rn
    FROM sesiones WHERE estudiante_id IN (SELECT id FROM estudiantes) AND sesion_num IS NOT NULL) WHERE rn = 1),
att AS (SELECT f.cohorte, f.estudiante_id AS id, f.sesion_num FROM firsts f JOIN cohortes c ON c.cohorte = f.cohorte
        WHERE f.tipo_asistencia IN ('EN VIVO', 'GRABACIÓN') AND f.sesion_num BETWEEN 1 AND c.n_sesiones),
items AS (SELECT cohorte, unnest(range(1, n_sesiones))::INT AS sesion_num FROM cohortes WHERE convencion = 'positivos'),
counts AS (SELECT i.cohorte, i.sesion_num, count(a.id) AS asistentes, count(b.id) AS retenidos
           FROM items i
           LEFT JOIN att a ON a.cohorte = i.cohorte AND a.sesion_num = i.sesion_num
           LEFT JOIN att b ON b.cohorte = a.cohorte AND b.id = a.id AND b.sesion_num = a.sesion_num + 1
           GROUP BY 1, 2)
SELECT cohorte, sesion_num, asistentes, retenidos,
       CASE WHEN asistentes > 0 THEN retenidos / asistentes::DOUBLE END AS tasa_retencion
FROM counts
