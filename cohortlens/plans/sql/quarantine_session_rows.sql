-- Session rows failing validation, with the first failed check.
SELECT evento_id, estudiante_id, sesion_num AS item_num, tipo_asistencia AS estado, timestamp, s.cohorte,
  CASE WHEN c.cohorte IS NULL THEN 'cohorte_desconocida'
       WHEN estudiante_id IS NULL THEN 'estudiante_nulo'
       WHEN estudiante_id NOT IN (SELECT id FROM estudiantes) THEN 'estudiante_desconocido'
       WHEN sesion_num IS NULL THEN 'item_nulo'
       WHEN sesion_num < 1 OR sesion_num > c.n_sesiones THEN 'item_fuera_de_rango'
       WHEN timestamp IS NULL THEN 'timestamp_nulo'
       WHEN tipo_asistencia IS NULL OR tipo_asistencia NOT IN ('EN VIVO', 'GRABACIÓN') THEN 'estado_invalido'
  END AS motivo
FROM sesiones s LEFT JOIN cohortes c ON c.cohorte = s.cohorte
WHERE motivo IS NOT NULL
