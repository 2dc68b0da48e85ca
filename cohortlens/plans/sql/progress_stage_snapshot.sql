-- Summaries of each sparse cohort restricted to the items of progress stages 0, 1 and 2.
WITH st AS (
  SELECT c.cohorte, m.momento, greatest(1, (c.n_sesiones * m.d) // 10)::INT AS ks,
         greatest(1, (c.n_trabajos * m.d) // 10)::INT AS kt
  FROM cohortes c CROSS JOIN (VALUES (0, 2), (1, 5), (2, 10)) m(momento, d)
  WHERE c.convencion = 'positivos'),
s AS (SELECT st.cohorte, st.momento, x.estudiante_id, count(*) AS n, min(x.timestamp) AS mn, max(x.timestamp) AS mx
      FROM st JOIN sesiones x ON x.cohorte = st.cohorte AND x.sesion_num <= st.ks
      WHERE x.estudiante_id IS NOT NULL GROUP BY ALL),
t AS (SELECT st.cohorte, st.momento, x.estudiante_id, count(*) AS n, min(x.timestamp) AS mn, max(x.timestamp) AS mx
      FROM st JOIN trabajos x ON x.cohorte = st.cohorte AND x.trabajo_num <= st.kt
      WHERE x.estudiante_id IS NOT NULL GROUP BY ALL)
SELECT st.cohorte, st.momento::INT AS momento, coalesce(s.estudiante_id, t.estudiante_id) AS estudiante_id,
       st.ks AS k_sesiones, st.kt AS k_trabajos, s.n AS sesiones_asistidas, t.n AS trabajos_entregados,
       ((2000 * s.n + st.ks) // (2 * st.ks)) / 10.0::DOUBLE AS pct_asistencia,
       ((2000 * t.n + st.kt) // (2 * st.kt)) / 10.0::DOUBLE AS pct_entrega,
       least(s.mn, t.mn) AS primera_actividad, greatest(s.mx, t.mx) AS ultima_actividad
FROM s FULL OUTER JOIN t ON s.cohorte = t.cohorte AND s.momento = t.momento AND s.estudiante_id = t.estudiante_id
JOIN st ON st.cohorte = coalesce(s.cohorte, t.cohorte) AND st.momento = coalesce(s.momento, t.momento)
