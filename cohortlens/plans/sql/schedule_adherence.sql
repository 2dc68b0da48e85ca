-- Offset of every logged event from its planned slot, with an early / on-time / late label.
WITH ev AS (
  SELECT evento_id, cohorte, 'sesion' AS tipo_item, sesion_num AS item_num, timestamp FROM sesiones
  UNION ALL SELECT evento_id, cohorte, 'trabajo', trabajo_num, timestamp FROM trabajos),
j AS (
  SELECT e.*, c.inicio, epoch_us(c.fin) - epoch_us(c.inicio) AS span, c.n_sesiones, c.jitter_dias,
         CASE WHEN e.tipo_item = 'sesion' THEN e.item_num
              ELSE ((e.item_num - 1) * (c.n_sesiones - 1)) // greatest(c.n_trabajos - 1, 1) + 1 END AS slot
  FROM ev e JOIN cohortes c ON c.cohorte = e.cohorte
  WHERE e.timestamp IS NOT NULL AND e.item_num >= 1
    AND e.item_num <= CASE WHEN e.tipo_item = 'sesion' THEN c.n_sesiones ELSE c.n_trabajos END),
d AS (SELECT *, (epoch_us(timestamp) - epoch_us(inicio) - span * (slot - 1) / greatest(n_sesiones - 1, 1)::DOUBLE)
                / 3600000000.0 AS desfase_horas,
             least(jitter_dias * 86400000000.0, span / n_sesiones / 2.0) / 3600000000.0 AS w_h FROM j)
SELECT evento_id, cohorte, tipo_item, item_num, timestamp, desfase_horas,
       CASE WHEN desfase_horas < -w_h THEN 'temprano' WHEN desfase_horas > w_h THEN 'tarde' ELSE 'a_tiempo' END AS etiqueta
FROM d
