-- Per cohort and student with any logged row: counts, percentages, activity bounds.
WITH n AS (
  SELECT cohorte, max(n_s) AS n_s, max(n_t) AS n_t FROM (
    SELECT cohorte, max(sesion_num) AS n_s, NULL::INT AS n_t FROM sesiones GROUP BY 1
    UNION ALL
    SELECT cohorte, NULL, max(trabajo_num) FROM trabajos GROUP BY 1) GROUP BY 1),
s AS (SELECT cohorte, estudiante_id, count(*) AS sa,
             count(*) FILTER (WHERE tipo_asistencia = 'EN VIVO') AS sv,
             count(*) FILTER (WHERE tipo_asistencia = 'GRABACIÓN') AS sg,
             min(timestamp) AS s_min, max(timestamp) AS s_max
      FROM sesiones WHERE estudiante_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT cohorte, estudiante_id, count(*) AS te, min(timestamp) AS t_min, max(timestamp) AS t_max
      FROM trabajos WHERE estudiante_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.cohorte, t.cohorte) AS cohorte,
       coalesce(s.estudiante_id, t.estudiante_id) AS estudiante_id,
       s.sa AS sesiones_asistidas, s.sv AS sesiones_en_vivo, s.sg AS sesiones_grabacion,
       t.te AS trabajos_entregados,
       CASE WHEN coalesce(n.n_s, 0) > 0 THEN ((2000 * s.sa + n.n_s) // (2 * n.n_s)) / 10.0::DOUBLE END AS pct_asistencia,
       CASE WHEN coalesce(n.n_t, 0) > 0 THEN ((2000 * t.te + n.n_t) // (2 * n.n_t)) / 10.0::DOUBLE END AS pct_entrega,
       least(s.s_min, t.t_min) AS primera_actividad,
       greatest(s.s_max, t.t_max) AS ultima_actividad
FROM s FULL OUTER JOIN t ON s.cohorte = t.cohorte AND s.estudiante_id = t.estudiante_id
LEFT JOIN n ON n.cohorte = coalesce(s.cohorte, t.cohorte)
