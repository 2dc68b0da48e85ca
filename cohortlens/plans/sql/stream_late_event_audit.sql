-- Events older than the newest one received before their day of receipt, less 7 days.
WITH days AS (SELECT log, recibido::DATE AS dia, max(timestamp) AS ultima FROM recepciones GROUP BY 1, 2),
marks AS (SELECT d.log, d.dia, max(e.ultima) - INTERVAL 7 DAY AS marca
          FROM days d JOIN days e ON e.log = d.log AND e.dia < d.dia GROUP BY 1, 2)
SELECT r.recepcion_id, r.log, r.cohorte, r.estudiante_id, r.item_num, r.timestamp, r.recibido, m.marca,
       (epoch_us(m.marca) - epoch_us(r.timestamp)) / 3600000000.0::DOUBLE AS retraso_horas
FROM recepciones r JOIN marks m ON m.log = r.log AND m.dia = r.recibido::DATE
WHERE r.timestamp < m.marca
