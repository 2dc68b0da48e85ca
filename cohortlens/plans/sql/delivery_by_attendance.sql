-- Deliveries of each planned assignment by how active students attended the session of its slot.
WITH c AS (SELECT * FROM cohortes WHERE convencion = 'positivos'),
active AS (
  SELECT DISTINCT cohorte, estudiante_id AS id FROM
    (SELECT cohorte, estudiante_id FROM sesiones UNION ALL SELECT cohorte, estudiante_id FROM trabajos)
  WHERE estudiante_id IN (SELECT id FROM estudiantes)),
items AS (
  SELECT cohorte, CAST(j AS INTEGER) AS trabajo_num,
         CAST(((j - 1) * (n_sesiones - 1)) // greatest(n_trabajos - 1, 1) + 1 AS INTEGER) AS sesion_num
  FROM (SELECT *, unnest(range(1, n_trabajos + 1)) AS j FROM c)),
cells AS (
  SELECT cohorte, estudiante_id AS id, sesion_num, tipo_asistencia FROM (
    SELECT *, row_number() OVER (PARTITION BY cohorte, estudiante_id, sesion_num
                                 ORDER BY timestamp NULLS LAST, evento_id) AS rn FROM sesiones)
  WHERE rn = 1 AND tipo_asistencia IN ('EN VIVO', 'GRABACIÓN')),
delivered AS (SELECT DISTINCT cohorte, estudiante_id AS id, trabajo_num FROM trabajos),
counted AS (
  SELECT i.cohorte, i.trabajo_num, coalesce(s.tipo_asistencia, 'SIN ASISTENCIA') AS asistencia,
         count(*) AS estudiantes, count(d.id) AS entregas
  FROM items i JOIN active a USING (cohorte)
  LEFT JOIN cells s ON s.cohorte = i.cohorte AND s.id = a.id AND s.sesion_num = i.sesion_num
  LEFT JOIN delivered d ON d.cohorte = i.cohorte AND d.id = a.id AND d.trabajo_num = i.trabajo_num
  GROUP BY ALL)
SELECT i.cohorte, i.trabajo_num, g.asistencia, i.sesion_num, coalesce(estudiantes, 0) AS estudiantes,
       coalesce(entregas, 0) AS entregas, entregas / CAST(estudiantes AS DOUBLE) AS tasa_entrega
FROM items i CROSS JOIN (VALUES ('EN VIVO'), ('GRABACIÓN'), ('SIN ASISTENCIA')) AS g(asistencia)
LEFT JOIN counted k ON k.cohorte = i.cohorte AND k.trabajo_num = i.trabajo_num AND k.asistencia = g.asistencia
