-- Opening and closing survey response rates over the roster.
SELECT encuesta, total, respondidas, no_respondidas, nulos,
       CASE WHEN respondidas + no_respondidas > 0 THEN respondidas / (respondidas + no_respondidas)::DOUBLE END AS tasa
FROM (
  SELECT 'encuesta_inicial' AS encuesta, count(*) AS total,
         count(*) FILTER (WHERE encuesta_inicial >= 1) AS respondidas,
         count(*) FILTER (WHERE encuesta_inicial <= 0) AS no_respondidas,
         count(*) FILTER (WHERE encuesta_inicial IS NULL) AS nulos FROM estudiantes
  UNION ALL
  SELECT 'encuesta_final', count(*), count(*) FILTER (WHERE encuesta_final >= 1),
         count(*) FILTER (WHERE encuesta_final <= 0), count(*) FILTER (WHERE encuesta_final IS NULL)
  FROM estudiantes)
