-- Legacy monitoring table of dense cohort 'piloto_m2': per observed item the first row's status
-- or delivery and time, absence-aware counts, distinct-ordinal denominators, no score.
WITH s AS (SELECT * FROM sesiones_densas WHERE cohorte = 'piloto_m2'),
t AS (SELECT * FROM trabajos_densos WHERE cohorte = 'piloto_m2'),
s_items AS (SELECT DISTINCT sesion_num FROM s WHERE sesion_num IS NOT NULL),
t_items AS (SELECT DISTINCT trabajo_num FROM t WHERE trabajo_num IS NOT NULL),
s_first AS (SELECT estudiante_id, sesion_num, tipo_asistencia, timestamp FROM (
              SELECT *, row_number() OVER (PARTITION BY estudiante_id, sesion_num
                                           ORDER BY timestamp NULLS LAST, evento_id) AS rn FROM s) WHERE rn = 1),
t_first AS (SELECT estudiante_id, trabajo_num, entregado, timestamp FROM (
              SELECT *, row_number() OVER (PARTITION BY estudiante_id, trabajo_num
                                           ORDER BY timestamp NULLS LAST, evento_id) AS rn FROM t) WHERE rn = 1),
s_det AS (SELECT r.id, list({'sesion_num': i.sesion_num, 'tipo_asistencia': f.tipo_asistencia,
                             'timestamp': f.timestamp} ORDER BY i.sesion_num) AS d
          FROM estudiantes r CROSS JOIN s_items i
          LEFT JOIN s_first f ON f.estudiante_id = r.id AND f.sesion_num = i.sesion_num GROUP BY r.id),
t_det AS (SELECT r.id, list({'trabajo_num': i.trabajo_num, 'entregado': f.entregado,
                             'timestamp': f.timestamp} ORDER BY i.trabajo_num) AS d
          FROM estudiantes r CROSS JOIN t_items i
          LEFT JOIN t_first f ON f.estudiante_id = r.id AND f.trabajo_num = i.trabajo_num GROUP BY r.id),
ss AS (SELECT estudiante_id AS id,
              count(*) FILTER (WHERE tipo_asistencia IS NOT NULL AND tipo_asistencia <> 'SIN ASISTENCIA') AS sa,
              count(*) FILTER (WHERE tipo_asistencia = 'EN VIVO') AS sv,
              count(*) FILTER (WHERE tipo_asistencia = 'GRABACIÓN') AS sg,
              min(timestamp) AS mn, max(timestamp) AS mx FROM s GROUP BY 1),
ts AS (SELECT estudiante_id AS id, count(*) FILTER (WHERE entregado) AS te,
              min(timestamp) AS mn, max(timestamp) AS mx FROM t GROUP BY 1),
n AS (SELECT (SELECT count(*) FROM s_items) AS ns, (SELECT count(*) FROM t_items) AS nt)
SELECT r.id, r.name, r.username, r.email, r.pregunta_1, r.pregunta_2, r.pregunta_3,
       r.encuesta_inicial, r.encuesta_final,
       coalesce(sd.d, []) AS sesion_detalle, coalesce(td.d, []) AS trabajo_detalle,
       ss.sa AS sesiones_asistidas, ss.sv AS sesiones_en_vivo, ss.sg AS sesiones_grabacion,
       ts.te AS trabajos_entregados,
       CASE WHEN n.ns > 0 THEN ((2000 * ss.sa + n.ns) // (2 * n.ns)) / 10.0::DOUBLE END AS pct_asistencia,
       CASE WHEN n.nt > 0 THEN ((2000 * ts.te + n.nt) // (2 * n.nt)) / 10.0::DOUBLE END AS pct_entrega,
       least(ss.mn, ts.mn) AS primera_actividad, greatest(ss.mx, ts.mx) AS ultima_actividad
FROM estudiantes r CROSS JOIN n
LEFT JOIN s_det sd ON sd.id = r.id LEFT JOIN t_det td ON td.id = r.id
LEFT JOIN ss ON ss.id = r.id LEFT JOIN ts ON ts.id = r.id
