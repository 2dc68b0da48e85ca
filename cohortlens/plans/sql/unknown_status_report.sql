-- Every session status other than the two valid ones, its frequency and its likely meaning.
WITH c AS (SELECT tipo_asistencia AS estado, count(*) AS filas FROM sesiones
           WHERE tipo_asistencia IS NULL OR tipo_asistencia NOT IN ('EN VIVO', 'GRABACIÓN') GROUP BY 1),
f AS (SELECT *, upper(regexp_replace(trim(replace(strip_accents(estado), '_', ' ')), ' +', ' ', 'g')) AS plano FROM c)
SELECT estado, filas,
       CASE WHEN plano = 'EN VIVO' THEN 'EN VIVO' WHEN plano = 'GRABACION' THEN 'GRABACIÓN' END AS sugerido
FROM f
