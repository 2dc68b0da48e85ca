-- Roster e-mails held by two or more students, ignoring case, surrounding spaces and Unicode form.
WITH k AS (SELECT lower(nfc_normalize(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS correo, id
           FROM estudiantes)
SELECT correo, count(*) AS n, list(id ORDER BY id) AS ids
FROM k WHERE correo IS NOT NULL AND correo <> '' GROUP BY 1 HAVING count(*) >= 2
