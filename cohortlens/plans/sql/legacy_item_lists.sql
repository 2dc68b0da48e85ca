-- Per dense cohort and item kind: distinct observed ordinals, ascending, and their number.
SELECT cohorte, 'sesion' AS tipo_item, list(DISTINCT sesion_num ORDER BY sesion_num) FILTER (WHERE sesion_num IS NOT NULL) AS items,
       count(DISTINCT sesion_num)::INT AS n_items FROM sesiones_densas GROUP BY 1
UNION ALL
SELECT cohorte, 'trabajo', list(DISTINCT trabajo_num ORDER BY trabajo_num) FILTER (WHERE trabajo_num IS NOT NULL),
       count(DISTINCT trabajo_num)::INT FROM trabajos_densos GROUP BY 1
