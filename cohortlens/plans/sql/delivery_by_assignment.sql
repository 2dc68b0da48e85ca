-- Per cohort and assignment ordinal: rows marked delivered and their share of the roster.
SELECT cohorte, trabajo_num, count(*) FILTER (WHERE entregado) AS cnt,
       ((2000 * count(*) FILTER (WHERE entregado) + (SELECT count(*) FROM estudiantes)) // (2 * (SELECT count(*) FROM estudiantes))) / 10.0::DOUBLE AS pct
FROM trabajos GROUP BY 1, 2
