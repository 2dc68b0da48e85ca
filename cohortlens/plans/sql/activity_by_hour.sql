-- Events per cohort, ISO weekday and hour over both sparse logs.
SELECT cohorte, isodow(timestamp)::INT AS dia_semana, hour(timestamp)::INT AS hora, count(*) AS filas
FROM (SELECT cohorte, timestamp FROM sesiones UNION ALL SELECT cohorte, timestamp FROM trabajos)
WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
