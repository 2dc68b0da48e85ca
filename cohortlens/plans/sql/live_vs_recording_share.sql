-- Per sparse cohort and planned session: roster students attending live vs recording.
WITH firsts AS (
  SELECT cohorte, estudiante_id, sesion_num, tipo_asistencia FROM (
    SELECT *, row_number() OVER (PARTITION BY cohorte, estudiante_id, sesion_num
                                 ORDER BY timestamp NULLS LAST, evento_id) AS rn
    FROM sesiones WHERE estudiante_id IN (SELECT id FROM estudiantes) AND sesion_num IS NOT NULL)
  WHERE rn = 1),
items AS (SELECT cohorte, unnest(range(1, n_sesiones + 1))::INT AS sesion_num FROM cohortes
          WHERE convencion = 'positivos'),
counts AS (SELECT i.cohorte, i.sesion_num,
                  count(f.estudiante_id) FILTER (WHERE f.tipo_asistencia = 'EN VIVO') AS en_vivo,
                  count(f.estudiante_id) FILTER (WHERE f.tipo_asistencia = 'GRABACIÓN') AS grabacion
           FROM items i LEFT JOIN firsts f ON f.cohorte = i.cohorte AND f.sesion_num = i.sesion_num
           GROUP BY 1, 2)
SELECT cohorte, sesion_num, en_vivo, grabacion,
       CASE WHEN en_vivo + grabacion > 0 THEN en_vivo / (en_vivo + grabacion)::DOUBLE END AS cuota_en_vivo
FROM counts
