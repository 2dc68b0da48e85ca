-- Inferred session and assignment totals per cohort, without and with the 2025-10-20 cutoff.
SELECT c.cohorte, k.corte,
  coalesce((SELECT max(sesion_num) FROM sesiones s WHERE s.cohorte = c.cohorte
            AND (k.corte IS NULL OR s.timestamp < k.corte::TIMESTAMP)), 0)::INT AS n_sesiones_inferido,
  coalesce((SELECT max(trabajo_num) FROM trabajos t WHERE t.cohorte = c.cohorte
            AND (k.corte IS NULL OR t.timestamp < k.corte::TIMESTAMP)), 0)::INT AS n_trabajos_inferido
FROM cohortes c CROSS JOIN (SELECT NULL::DATE AS corte UNION ALL SELECT DATE '2025-10-20') k
