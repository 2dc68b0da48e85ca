-- Assignment rows failing validation, with the first failed check.
SELECT evento_id, estudiante_id, trabajo_num AS item_num, CAST(entregado AS VARCHAR) AS estado, timestamp, t.cohorte,
  CASE WHEN c.cohorte IS NULL THEN 'cohorte_desconocida'
       WHEN estudiante_id IS NULL THEN 'estudiante_nulo'
       WHEN estudiante_id NOT IN (SELECT id FROM estudiantes) THEN 'estudiante_desconocido'
       WHEN trabajo_num IS NULL THEN 'item_nulo'
       WHEN trabajo_num < 1 OR trabajo_num > c.n_trabajos THEN 'item_fuera_de_rango'
       WHEN timestamp IS NULL THEN 'timestamp_nulo'
       WHEN entregado IS NOT TRUE THEN 'estado_invalido'
  END AS motivo
FROM trabajos t LEFT JOIN cohortes c ON c.cohorte = t.cohorte
WHERE motivo IS NOT NULL
