-- First event of every cohort, student and assignment, with the cell's row count.
SELECT cohorte, estudiante_id, trabajo_num, evento_id, entregado, timestamp, n_filas FROM (
  SELECT *, row_number() OVER (PARTITION BY cohorte, estudiante_id, trabajo_num
                               ORDER BY timestamp NULLS LAST, evento_id) AS rn,
         count(*) OVER (PARTITION BY cohorte, estudiante_id, trabajo_num) AS n_filas
  FROM trabajos WHERE estudiante_id IS NOT NULL AND trabajo_num IS NOT NULL)
WHERE rn = 1
