-- Absence-aware summaries per dense cohort and student; denominators are distinct ordinals.
WITH n AS (SELECT cohorte, max(ns) AS ns, max(nt) AS nt FROM (
             SELECT cohorte, count(DISTINCT sesion_num) AS ns, NULL::BIGINT AS nt FROM sesiones_densas GROUP BY 1
             UNION ALL SELECT cohorte, NULL, count(DISTINCT trabajo_num) FROM trabajos_densos GROUP BY 1)
           GROUP BY 1),
s AS (SELECT cohorte, estudiante_id,
             count(*) FILTER (WHERE tipo_asistencia IS NOT NULL AND tipo_asistencia <> 'SIN ASISTENCIA') AS sa,
             count(*) FILTER (WHERE tipo_asistencia = 'EN VIVO') AS sv,
             count(*) FILTER (WHERE tipo_asistencia = 'GRABACIÓN') AS sg,
             min(timestamp) AS s_min, max(timestamp) AS s_max
      FROM sesiones_densas WHERE estudiante_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT cohorte, estudiante_id, count(*) FILTER (WHERE entregado) AS te,
             min(timestamp) AS t_min, max(timestamp) AS t_max
      FROM trabajos_densos WHERE estudiante_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.cohorte, t.cohorte) AS cohorte, coalesce(s.estudiante_id, t.estudiante_id) AS estudiante_id,
       s.sa AS sesiones_asistidas, s.sv AS sesiones_en_vivo, s.sg AS sesiones_grabacion,
       t.te AS trabajos_entregados,
       CASE WHEN coalesce(n.ns, 0) > 0 THEN ((2000 * s.sa + n.ns) // (2 * n.ns)) / 10.0::DOUBLE END AS pct_asistencia,
       CASE WHEN coalesce(n.nt, 0) > 0 THEN ((2000 * t.te + n.nt) // (2 * n.nt)) / 10.0::DOUBLE END AS pct_entrega,
       least(s.s_min, t.t_min) AS primera_actividad, greatest(s.s_max, t.t_max) AS ultima_actividad
FROM s FULL OUTER JOIN t ON s.cohorte = t.cohorte AND s.estudiante_id = t.estudiante_id
LEFT JOIN n ON n.cohorte = coalesce(s.cohorte, t.cohorte)
