-- Per sparse cohort: Pearson correlation of session and delivery counts of active students.
-- Built on the all-cohort monitoring table, written as a plain students x items grid.
WITH cs AS (SELECT cohorte FROM cohortes WHERE convencion = 'positivos'),
s AS (SELECT * FROM sesiones WHERE cohorte IN (SELECT cohorte FROM cs)),
t AS (SELECT * FROM trabajos WHERE cohorte IN (SELECT cohorte FROM cs)),
n AS (SELECT cs.cohorte,
             coalesce((SELECT max(sesion_num) FROM s WHERE s.cohorte = cs.cohorte), 0) AS n_s,
             coalesce((SELECT max(trabajo_num) FROM t WHERE t.cohorte = cs.cohorte), 0) AS n_t FROM cs),
s_first AS (
  SELECT cohorte, estudiante_id, sesion_num, tipo_asistencia FROM (
    SELECT *, row_number() OVER (PARTITION BY cohorte, estudiante_id, sesion_num
                                 ORDER BY timestamp NULLS LAST, evento_id) AS rn
    FROM s WHERE estudiante_id IS NOT NULL AND sesion_num IS NOT NULL) WHERE rn = 1),
t_cells AS (SELECT DISTINCT cohorte, estudiante_id, trabajo_num FROM t
            WHERE estudiante_id IS NOT NULL AND trabajo_num IS NOT NULL),
s_items AS (SELECT cohorte, unnest(range(1, n_s + 1)) AS i FROM n),
t_items AS (SELECT cohorte, unnest(range(1, n_t + 1)) AS j FROM n),
s_grid AS (
  SELECT g.cohorte, r.id, g.i, coalesce(c.tipo_asistencia, 'SIN ASISTENCIA') AS estado
  FROM s_items g CROSS JOIN estudiantes r
  LEFT JOIN s_first c ON c.cohorte = g.cohorte AND c.estudiante_id = r.id AND c.sesion_num = g.i),
t_grid AS (
  SELECT g.cohorte, r.id, g.j, CASE WHEN c.estudiante_id IS NULL THEN 0 ELSE 1 END::TINYINT AS entregado
  FROM t_items g CROSS JOIN estudiantes r
  LEFT JOIN t_cells c ON c.cohorte = g.cohorte AND c.estudiante_id = r.id AND c.trabajo_num = g.j),
s_arr AS (
  SELECT cohorte, id, list(estado ORDER BY i) AS sesiones,
         count(*) FILTER (WHERE estado IN ('EN VIVO', 'GRABACIÓN')) AS attended,
         list('sesion_' || i ORDER BY i) FILTER (WHERE estado NOT IN ('EN VIVO', 'GRABACIÓN')) AS pend
  FROM s_grid GROUP BY 1, 2),
t_arr AS (
  SELECT cohorte, id, list(entregado ORDER BY j) AS trabajos,
         count(*) FILTER (WHERE entregado = 1) AS delivered,
         list('trabajo_' || j ORDER BY j) FILTER (WHERE entregado <> 1) AS pend
  FROM t_grid GROUP BY 1, 2),
s_sum AS (
  SELECT cohorte, estudiante_id AS id, count(*) AS sesiones_asistidas,
         count(*) FILTER (WHERE tipo_asistencia = 'EN VIVO') AS sesiones_en_vivo,
         count(*) FILTER (WHERE tipo_asistencia = 'GRABACIÓN') AS sesiones_grabacion,
         min(timestamp) AS s_min, max(timestamp) AS s_max
  FROM s WHERE estudiante_id IS NOT NULL GROUP BY 1, 2),
t_sum AS (
  SELECT cohorte, estudiante_id AS id, count(*) AS trabajos_entregados,
         min(timestamp) AS t_min, max(timestamp) AS t_max
  FROM t WHERE estudiante_id IS NOT NULL GROUP BY 1, 2),
mt AS (
SELECT n.cohorte, r.id, r.name, r.username, r.email, r.encuesta_inicial, r.encuesta_final,
       coalesce(sa.sesiones, []::VARCHAR[]) AS sesiones,
       coalesce(ta.trabajos, []::TINYINT[]) AS trabajos,
       least(ss.s_min, ts.t_min) AS primera_actividad,
       ss.sesiones_asistidas, ss.sesiones_en_vivo, ss.sesiones_grabacion,
       ts.trabajos_entregados,
       CASE WHEN n.n_s > 0 THEN ((2000 * ss.sesiones_asistidas + n.n_s) // (2 * n.n_s)) / 10.0::DOUBLE END AS pct_asistencia,
       CASE WHEN n.n_t > 0 THEN ((2000 * ts.trabajos_entregados + n.n_t) // (2 * n.n_t)) / 10.0::DOUBLE END AS pct_entrega,
       greatest(ss.s_max, ts.t_max) AS ultima_actividad,
       least(CASE WHEN n.n_s > 0 THEN coalesce(sa.attended, 0) / n.n_s::DOUBLE ELSE 0.0 END, 1.0) * 40.0
         + least(CASE WHEN n.n_t > 0 THEN coalesce(ta.delivered, 0) / n.n_t::DOUBLE ELSE 0.0 END, 1.0) * 50.0
         + r.encuesta_inicial * 5.0 + r.encuesta_final * 5.0 AS complecion_min,
       coalesce(sa.pend, []::VARCHAR[]) AS sesiones_no_vistas,
       coalesce(ta.pend, []::VARCHAR[]) AS trabajos_no_avalados
FROM n CROSS JOIN estudiantes r
LEFT JOIN s_arr sa ON sa.cohorte = n.cohorte AND sa.id = r.id
LEFT JOIN t_arr ta ON ta.cohorte = n.cohorte AND ta.id = r.id
LEFT JOIN s_sum ss ON ss.cohorte = n.cohorte AND ss.id = r.id
LEFT JOIN t_sum ts ON ts.cohorte = n.cohorte AND ts.id = r.id)
SELECT cohorte, count(*) FILTER (WHERE sesiones_asistidas IS NOT NULL AND trabajos_entregados IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE sesiones_asistidas IS NOT NULL AND trabajos_entregados IS NOT NULL) >= 2 AND var_pop(sesiones_asistidas) FILTER (WHERE trabajos_entregados IS NOT NULL) > 0 AND var_pop(trabajos_entregados) FILTER (WHERE sesiones_asistidas IS NOT NULL) > 0 THEN corr(sesiones_asistidas, trabajos_entregados) END AS correlacion FROM mt GROUP BY 1
