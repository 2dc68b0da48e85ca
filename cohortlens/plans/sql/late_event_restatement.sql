-- Weekly reports of the sparse cohorts as first given and after all late events, cell by cell.
WITH k AS (
  SELECT cohorte, n_sesiones, n_trabajos, unnest(range(
           date_trunc('week', inicio) + INTERVAL 7 DAY, date_trunc('week', fin) + INTERVAL 8 DAY, INTERVAL 7 DAY)) AS corte
  FROM cohortes WHERE convencion = 'positivos'),
v AS (
  SELECT k.*, r.log, r.estudiante_id, r.item_num, r.timestamp, r.recepcion_id, r.recibido < k.corte AS a_tiempo,
         r.log = 'trabajos' OR coalesce(r.tipo_asistencia IN ('EN VIVO', 'GRABACIÓN'), false) AS ok
  FROM k JOIN recepciones r ON r.cohorte = k.cohorte AND r.timestamp < k.corte),
late AS (SELECT cohorte, corte, count(*) AS n FROM v WHERE NOT a_tiempo GROUP BY 1, 2),
cells AS (
  SELECT cohorte, corte, estudiante_id AS id, log, item_num,
         first(ok ORDER BY timestamp, recepcion_id) AS final,
         coalesce(first(ok ORDER BY timestamp, recepcion_id) FILTER (WHERE a_tiempo), false) AS informado
  FROM v WHERE item_num BETWEEN 1 AND CASE WHEN log = 'sesiones' THEN n_sesiones ELSE n_trabajos END
  GROUP BY ALL),
n AS (
  SELECT cohorte, corte, id,
         count(*) FILTER (WHERE log = 'sesiones' AND final) AS fs, count(*) FILTER (WHERE log = 'trabajos' AND final) AS ft,
         count(*) FILTER (WHERE log = 'sesiones' AND informado) AS rs, count(*) FILTER (WHERE log = 'trabajos' AND informado) AS rt
  FROM cells GROUP BY 1, 2, 3),
g AS (
  SELECT k.cohorte, k.corte, fs IS DISTINCT FROM rs OR ft IS DISTINCT FROM rt AS cambia,
         coalesce(coalesce(rs, 0) / nullif(n_sesiones, 0)::DOUBLE, 0) * 40 + coalesce(coalesce(rt, 0) / nullif(n_trabajos, 0)::DOUBLE, 0) * 50
           + e.encuesta_inicial * 5 + e.encuesta_final * 5 AS informado,
         coalesce(coalesce(fs, 0) / nullif(n_sesiones, 0)::DOUBLE, 0) * 40 + coalesce(coalesce(ft, 0) / nullif(n_trabajos, 0)::DOUBLE, 0) * 50
           + e.encuesta_inicial * 5 + e.encuesta_final * 5 AS final
  FROM k CROSS JOIN estudiantes e LEFT JOIN n ON n.cohorte = k.cohorte AND n.corte = k.corte AND n.id = e.id)
SELECT g.cohorte, g.corte::DATE AS corte, coalesce(any_value(late.n), 0) AS filas_tardias,
       count(*) FILTER (WHERE cambia) AS estudiantes_cambiados,
       avg(informado) AS puntaje_informado, avg(final) AS puntaje_final
FROM g LEFT JOIN late ON late.cohorte = g.cohorte AND late.corte = g.corte GROUP BY 1, 2
