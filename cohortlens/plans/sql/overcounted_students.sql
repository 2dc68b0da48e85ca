-- Students whose attendance or delivery percentage passes 100, with their repeated rows.
WITH n AS (
  SELECT cohorte, max(n_s) AS n_s, max(n_t) AS n_t FROM (
    SELECT cohorte, max(sesion_num) AS n_s, NULL::INT AS n_t FROM sesiones GROUP BY 1
    UNION ALL SELECT cohorte, NULL, max(trabajo_num) FROM trabajos GROUP BY 1) GROUP BY 1),
rows AS (SELECT cohorte, estudiante_id, 's' AS log, sesion_num AS item FROM sesiones WHERE estudiante_id IS NOT NULL
         UNION ALL SELECT cohorte, estudiante_id, 't', trabajo_num FROM trabajos WHERE estudiante_id IS NOT NULL),
per AS (SELECT r.cohorte, r.estudiante_id,
               count(*) FILTER (WHERE log = 's') AS sa, count(*) FILTER (WHERE log = 't') AS te,
               count(*) - count(DISTINCT CASE WHEN item IS NOT NULL THEN log || ':' || item END) AS rep
        FROM rows r GROUP BY 1, 2),
pct AS (SELECT per.*,
               CASE WHEN sa > 0 AND n.n_s > 0 THEN ((2000 * sa + n.n_s) // (2 * n.n_s)) / 10.0::DOUBLE END AS pa,
               CASE WHEN te > 0 AND n.n_t > 0 THEN ((2000 * te + n.n_t) // (2 * n.n_t)) / 10.0::DOUBLE END AS pe
        FROM per JOIN n ON n.cohorte = per.cohorte)
SELECT cohorte, estudiante_id, pa AS pct_asistencia, pe AS pct_entrega, rep AS filas_repetidas
FROM pct WHERE pa > 100.0 OR pe > 100.0
