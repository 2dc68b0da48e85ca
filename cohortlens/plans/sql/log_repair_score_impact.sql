-- Scores over planned items before and after misspelt statuses count and leaked absences don't.
WITH k AS (SELECT * FROM cohortes WHERE convencion = 'positivos'),
folded AS (SELECT *, upper(regexp_replace(trim(replace(strip_accents(tipo_asistencia), '_', ' ')), ' +', ' ', 'g')) AS plano
           FROM sesiones),
s AS (SELECT *, CASE WHEN tipo_asistencia IN ('EN VIVO', 'GRABACIÓN') THEN tipo_asistencia
                     WHEN plano = 'EN VIVO' THEN 'EN VIVO' WHEN plano = 'GRABACION' THEN 'GRABACIÓN'
                     ELSE tipo_asistencia END AS reparado FROM folded),
f0 AS (SELECT * FROM s QUALIFY row_number() OVER (
         PARTITION BY cohorte, estudiante_id, sesion_num ORDER BY timestamp NULLS LAST, evento_id) = 1),
s0 AS (SELECT f0.cohorte, estudiante_id AS id, count(*) AS n FROM f0 JOIN k ON k.cohorte = f0.cohorte
       WHERE sesion_num BETWEEN 1 AND n_sesiones AND tipo_asistencia IN ('EN VIVO', 'GRABACIÓN') GROUP BY 1, 2),
s1 AS (SELECT s.cohorte, estudiante_id AS id, count(DISTINCT sesion_num) AS n FROM s JOIN k ON k.cohorte = s.cohorte
       WHERE sesion_num BETWEEN 1 AND n_sesiones AND reparado IN ('EN VIVO', 'GRABACIÓN') GROUP BY 1, 2),
t AS (SELECT w.cohorte, estudiante_id AS id, count(DISTINCT trabajo_num) AS n0,
             count(DISTINCT trabajo_num) FILTER (WHERE entregado) AS n1
      FROM trabajos w JOIN k ON k.cohorte = w.cohorte WHERE trabajo_num BETWEEN 1 AND n_trabajos GROUP BY 1, 2),
c AS (SELECT cohorte, estudiante_id AS id, count(*) AS n FROM s
      WHERE reparado IS DISTINCT FROM tipo_asistencia GROUP BY 1, 2),
r AS (
  SELECT k.cohorte, e.id,
         coalesce(s0.n, 0) / nullif(n_sesiones, 0)::DOUBLE AS a0, coalesce(s1.n, 0) / nullif(n_sesiones, 0)::DOUBLE AS a1,
         coalesce(t.n0, 0) / nullif(n_trabajos, 0)::DOUBLE AS d0, coalesce(t.n1, 0) / nullif(n_trabajos, 0)::DOUBLE AS d1,
         e.encuesta_inicial * 5 + e.encuesta_final * 5 AS encuestas, coalesce(c.n, 0) AS estados_corregidos
  FROM k CROSS JOIN estudiantes e
  LEFT JOIN s0 ON s0.cohorte = k.cohorte AND s0.id = e.id
  LEFT JOIN s1 ON s1.cohorte = k.cohorte AND s1.id = e.id
  LEFT JOIN t ON t.cohorte = k.cohorte AND t.id = e.id
  LEFT JOIN c ON c.cohorte = k.cohorte AND c.id = e.id),
p AS (SELECT *, coalesce(a0, 0) * 40 + coalesce(d0, 0) * 50 + encuestas AS puntaje_original,
             coalesce(a1, 0) * 40 + coalesce(d1, 0) * 50 + encuestas AS puntaje_reparado FROM r)
SELECT cohorte, id, puntaje_original, puntaje_reparado, puntaje_reparado - puntaje_original AS cambio, estados_corregidos
FROM p
