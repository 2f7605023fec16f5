-- Per asset class: points, adjusted and invalid points, first ten adjusted issuers.
WITH r AS (
  SELECT counterpartyName AS Name, asset_class, Years, pd, line_no,
         NOT coalesce(Years > 0 AND pd >= 0 AND pd <= 1, false) AS invalid
  FROM pd_points),
v AS (
  SELECT *, row_number() OVER (PARTITION BY Name, asset_class ORDER BY Years, line_no) AS k,
         1 - pow(1 - pd, Years) AS c0 FROM r WHERE NOT invalid),
c AS (SELECT *, CASE WHEN k = 1 THEN least(c0, 1 - 1e-7) ELSE c0 END AS c FROM v),
l AS (
  SELECT *, max(c + least(1e-7, (1 - c) / 2)) OVER (PARTITION BY Name, asset_class ORDER BY Years, line_no
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lo
  FROM c),
p AS (
  SELECT Name, asset_class, line_no, false AS invalid,
         abs(1 - pow(1 - CASE WHEN lo IS NULL THEN c ELSE greatest(lo, least(c, 1 - 1e-9)) END, 1 / Years) - pd) > 1e-8 AS adjusted
  FROM l
  UNION ALL SELECT Name, asset_class, line_no, true, false FROM r WHERE invalid),
firsts AS (
  SELECT asset_class, Name, min(line_no) AS fl FROM p GROUP BY asset_class, Name HAVING bool_or(adjusted) AND Name IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asset_class ORDER BY fl) AS rk FROM firsts),
top AS (SELECT asset_class, list(Name ORDER BY rk) AS first_adjusted FROM ranked WHERE rk <= 10 GROUP BY asset_class)
SELECT p.asset_class, count(*) AS n_points, count(*) FILTER (WHERE adjusted) AS n_adjusted,
       count(*) FILTER (WHERE invalid) AS n_invalid,
       count(DISTINCT Name) FILTER (WHERE adjusted) AS n_issuers_adjusted,
       coalesce(any_value(t.first_adjusted), []::VARCHAR[]) AS first_adjusted
FROM p LEFT JOIN top t ON t.asset_class = p.asset_class
GROUP BY p.asset_class
