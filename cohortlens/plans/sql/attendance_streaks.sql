-- Per sparse cohort and roster student: longest run of attended planned sessions and the run at session N.
WITH firsts AS (
  SELECT cohorte, estudiante_id, sesion_num, tipo_asistencia FROM (
    SELECT *, row_number() OVER (PARTITION BY cohorte, estudiante_id, sesion_num
                                 ORDER BY timestamp NULLS LAST, evento_id) AS rn
    FROM sesiones WHERE estudiante_id IS NOT NULL AND sesion_num IS NOT NULL) WHERE rn = 1),
att AS (SELECT f.cohorte, f.estudiante_id AS id, f.sesion_num, c.n_sesiones
        FROM firsts f JOIN cohortes c ON c.cohorte = f.cohorte
        WHERE c.convencion = 'positivos' AND f.tipo_asistencia IN ('EN VIVO', 'GRABACIÓN')
          AND f.sesion_num BETWEEN 1 AND c.n_sesiones AND f.estudiante_id IN (SELECT id FROM estudiantes)),
runs AS (SELECT cohorte, id, count(*) AS largo, max(sesion_num) AS fin, max(n_sesiones) AS n FROM (
           SELECT *, sesion_num - row_number() OVER (PARTITION BY cohorte, id ORDER BY sesion_num) AS isla FROM att)
         GROUP BY cohorte, id, isla),
per AS (SELECT cohorte, id, max(largo) AS racha_max, max(largo) FILTER (WHERE fin = n) AS racha_final
        FROM runs GROUP BY 1, 2)
SELECT c.cohorte, r.id, coalesce(p.racha_max, 0)::INT AS racha_max, coalesce(p.racha_final, 0)::INT AS racha_final
FROM cohortes c CROSS JOIN estudiantes r
LEFT JOIN per p ON p.cohorte = c.cohorte AND p.id = r.id
WHERE c.convencion = 'positivos'
