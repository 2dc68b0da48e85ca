-- Planned calendar: slot centre and tolerated window of every cohort item.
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
FROM o
