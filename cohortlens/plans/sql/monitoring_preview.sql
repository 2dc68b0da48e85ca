-- The five rows of the 'aurora' monitoring table with the lowest ids.
-- Written as a plain grid (roster x items).
WITH s AS (SELECT * FROM sesiones WHERE cohorte = 'aurora'),
t AS (SELECT * FROM trabajos WHERE cohorte = 'aurora'),
n AS (SELECT coalesce((SELECT max(sesion_num) FROM s), 0) AS n_s,
             coalesce((SELECT max(trabajo_num) FROM t), 0) AS n_t),
s_first AS (
  SELECT estudiante_id, sesion_num, tipo_asistencia FROM (
    SELECT *, row_number() OVER (PARTITION BY estudiante_id, sesion_num
                                 ORDER BY timestamp NULLS LAST, evento_id) AS rn
    FROM s WHERE estudiante_id IS NOT NULL AND sesion_num IS NOT NULL) WHERE rn = 1),
t_cells AS (SELECT DISTINCT estudiante_id, trabajo_num FROM t
            WHERE estudiante_id IS NOT NULL AND trabajo_num IS NOT NULL),
s_grid AS (
  SELECT r.id, g.i, coalesce(c.tipo_asistencia, 'SIN ASISTENCIA') AS estado
  FROM estudiantes r
  CROSS JOIN (SELECT unnest(range(1, n_s + 1)) AS i FROM n) g
  LEFT JOIN s_first c ON c.estudiante_id = r.id AND c.sesion_num = g.i),
t_grid AS (
  SELECT r.id, g.j, CASE WHEN c.estudiante_id IS NULL THEN 0 ELSE 1 END::TINYINT AS entregado
  FROM estudiantes r
  CROSS JOIN (SELECT unnest(range(1, n_t + 1)) AS j FROM n) g
  LEFT JOIN t_cells c ON c.estudiante_id = r.id AND c.trabajo_num = g.j),
s_arr AS (
  SELECT id, list(estado ORDER BY i) AS sesiones,
         count(*) FILTER (WHERE estado IN ('EN VIVO', 'GRABACIÓN')) AS attended,
         list('sesion_' || i ORDER BY i) FILTER (WHERE estado NOT IN ('EN VIVO', 'GRABACIÓN')) AS pend
  FROM s_grid GROUP BY id),
t_arr AS (
  SELECT id, list(entregado ORDER BY j) AS trabajos,
         count(*) FILTER (WHERE entregado = 1) AS delivered,
         list('trabajo_' || j ORDER BY j) FILTER (WHERE entregado <> 1) AS pend
  FROM t_grid GROUP BY id),
s_sum AS (
  SELECT estudiante_id AS id, count(*) AS sesiones_asistidas,
         count(*) FILTER (WHERE tipo_asistencia = 'EN VIVO') AS sesiones_en_vivo,
         count(*) FILTER (WHERE tipo_asistencia = 'GRABACIÓN') AS sesiones_grabacion,
         min(timestamp) AS s_min, max(timestamp) AS s_max
  FROM s WHERE estudiante_id IS NOT NULL GROUP BY 1),
t_sum AS (
  SELECT estudiante_id AS id, count(*) AS trabajos_entregados,
         min(timestamp) AS t_min, max(timestamp) AS t_max
  FROM t WHERE estudiante_id IS NOT NULL GROUP BY 1)
SELECT r.id, r.name, r.username, r.email, r.encuesta_inicial, r.encuesta_final,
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
FROM estudiantes r CROSS JOIN n
LEFT JOIN s_arr sa ON sa.id = r.id
LEFT JOIN t_arr ta ON ta.id = r.id
LEFT JOIN s_sum ss ON ss.id = r.id
LEFT JOIN t_sum ts ON ts.id = r.id
ORDER BY r.id LIMIT 5
