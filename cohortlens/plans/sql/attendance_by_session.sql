-- Per cohort and session ordinal: non-absent rows and their share of the roster.
SELECT cohorte, sesion_num, count(*) AS cnt,
       ((2000 * count(*) + (SELECT count(*) FROM estudiantes)) // (2 * (SELECT count(*) FROM estudiantes))) / 10.0::DOUBLE AS pct
FROM sesiones
WHERE tipo_asistencia IS NOT NULL AND tipo_asistencia <> 'SIN ASISTENCIA'
GROUP BY 1, 2
