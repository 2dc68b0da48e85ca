-- Username and e-mail derived from each name by the handle rule, and whether the stored username agrees.
WITH n AS (SELECT id, username, regexp_replace(name, '^\s+|\s+$', '', 'g') AS nm FROM estudiantes),
p AS (SELECT id, username, split_part(nm, ' ', 1) AS first,
             CASE WHEN strpos(nm, ' ') > 0 THEN substr(nm, strpos(nm, ' ') + 1) ELSE '' END AS surname
      FROM n),
b AS (SELECT id, username, lower(substr(first, 1, 1) || replace(surname, ' ', '')) AS base FROM p)
SELECT id, base || CAST(id % 990 + 10 AS VARCHAR) AS usuario,
       base || CAST(id % 990 + 10 AS VARCHAR) || '@example.com' AS correo,
       CASE WHEN username IS NOT NULL THEN regexp_replace(username, '[0-9]+$', '') = base END AS coincide
FROM b
