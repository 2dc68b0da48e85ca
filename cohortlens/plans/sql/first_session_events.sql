-- First event of every cohort, student and session, with the cell's row count.
SELECT cohorte, estudiante_id, sesion_num, evento_id, tipo_asistencia, timestamp, n_filas FROM (
  SELECT *, row_number() OVER (PARTITION BY cohorte, estudiante_id, sesion_num
                               ORDER BY timestamp NULLS LAST, evento_id) AS rn,
         count(*) OVER (PARTITION BY cohorte, estudiante_id, sesion_num) AS n_filas
  FROM sesiones WHERE estudiante_id IS NOT NULL AND sesion_num IS NOT NULL)
WHERE rn = 1
