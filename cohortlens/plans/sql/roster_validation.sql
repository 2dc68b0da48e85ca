-- Roster students with unusable contact or survey fields, one row per failed check.
SELECT id, motivo FROM (
  SELECT id, 'email_invalido' AS motivo FROM estudiantes
  WHERE email IS NULL OR NOT regexp_matches(regexp_replace(email, '^\s+|\s+$', '', 'g'), '^[^@]+@[^@]+$')
  UNION ALL SELECT id, 'username_nulo' FROM estudiantes WHERE username IS NULL
  UNION ALL SELECT id, 'encuesta_fuera_de_rango' FROM estudiantes
  WHERE (encuesta_inicial IS NOT NULL AND encuesta_inicial NOT IN (0, 1))
     OR (encuesta_final IS NOT NULL AND encuesta_final NOT IN (0, 1))
  UNION ALL SELECT id, 'pregunta_3_fuera_de_rango' FROM estudiantes
  WHERE pregunta_3 IS NOT NULL AND (pregunta_3 < 1 OR pregunta_3 > 5))
