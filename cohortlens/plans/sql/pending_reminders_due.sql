-- Students' pending items whose planned window closed before 2025-10-20.
WITH calendar AS (
WITH items AS (
  SELECT cohorte, inicio, fin, jitter_dias, n_sesiones, 'sesion' AS tipo_item,
         unnest(range(1, n_sesiones + 1))::INT AS item_num, NULL::INT AS n_trabajos FROM cohortes
  UNION ALL
  SELECT cohorte, inicio, fin, jitter_dias, n_sesiones, 'trabajo', unnest(range(1, n_trabajos + 1))::INT, n_trabajos
  FROM cohortes),
slots AS (
  SELECT *, epoch_us(fin) - epoch_us(inicio) AS span,
         CASE WHEN tipo_item = 'sesion' THEN item_num
              ELSE ((item_num - 1) * (n_sesiones - 1)) // greatest(n_trabajos - 1, 1) + 1 END AS slot
  FROM items),
o AS (SELECT *, floor(span * (slot - 1) / greatest(n_sesiones - 1, 1)::DOUBLE) AS centre,
             least(jitter_dias * 86400000000.0, span / n_sesiones / 2.0) AS w FROM slots)
SELECT cohorte, tipo_item, item_num,
       inicio + to_microseconds(centre::BIGINT) AS centro,
       inicio + to_microseconds(floor(centre - w)::BIGINT) AS ventana_inicio,
       inicio + to_microseconds(floor(centre + w)::BIGINT) AS ventana_fin
FROM o),
due AS (SELECT c.cohorte, tipo_item, item_num FROM calendar c JOIN cohortes k ON k.cohorte = c.cohorte
        WHERE convencion = 'positivos' AND ventana_fin < TIMESTAMP '2025-10-20 00:00:00'),
done AS (
  SELECT cohorte, estudiante_id AS id, 'sesion' AS tipo_item, sesion_num AS item_num FROM (
    SELECT * FROM sesiones WHERE timestamp < TIMESTAMP '2025-10-20 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY cohorte, estudiante_id, sesion_num ORDER BY timestamp, evento_id) = 1)
  WHERE tipo_asistencia IN ('EN VIVO', 'GRABACIÓN')
  UNION
  SELECT cohorte, estudiante_id, 'trabajo', trabajo_num FROM trabajos
  WHERE timestamp < TIMESTAMP '2025-10-20 00:00:00'),
people AS (SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS correo FROM estudiantes),
owed AS (
  SELECT d.cohorte, p.id, p.correo, d.tipo_item, d.item_num FROM due d CROSS JOIN people p
  WHERE length(correo) - length(replace(correo, '@', '')) = 1 AND NOT EXISTS (
    SELECT 1 FROM done x WHERE x.cohorte = d.cohorte AND x.id = p.id
                           AND x.tipo_item = d.tipo_item AND x.item_num = d.item_num))
SELECT cohorte, id, correo,
       coalesce(list('sesion_' || item_num ORDER BY item_num) FILTER (WHERE tipo_item = 'sesion'), []) AS sesiones_no_vistas,
       coalesce(list('trabajo_' || item_num ORDER BY item_num) FILTER (WHERE tipo_item = 'trabajo'), []) AS trabajos_no_avalados,
       count(*)::INT AS n_pendientes
FROM owed GROUP BY 1, 2, 3
