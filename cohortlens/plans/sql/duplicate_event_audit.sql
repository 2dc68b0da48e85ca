-- Cells of the sparse logs holding two or more rows.
SELECT log, cohorte, estudiante_id, item_num, count(*) AS n_filas, count(DISTINCT evento_id) AS n_eventos,
       count(DISTINCT estado) AS estados, min(timestamp) AS primera, max(timestamp) AS ultima
FROM (SELECT 'sesiones' AS log, cohorte, estudiante_id, sesion_num AS item_num, evento_id,
             tipo_asistencia AS estado, timestamp FROM sesiones
      UNION ALL
      SELECT 'trabajos', cohorte, estudiante_id, trabajo_num, evento_id, entregado::VARCHAR, timestamp
      FROM trabajos)
WHERE estudiante_id IS NOT NULL AND item_num IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
