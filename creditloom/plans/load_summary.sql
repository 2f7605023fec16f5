-- Distinct issuers and instruments with a parent per asset class and cohort, plus a total.
WITH f AS (
  SELECT Name, asset_class FROM (
    SELECT regexp_replace(counterpartyName, '^\s+|\s+$', '', 'g') AS Name, asset_class,
           row_number() OVER (PARTITION BY regexp_replace(counterpartyName, '^\s+|\s+$', '', 'g') ORDER BY line_no) AS r
    FROM issuers WHERE length(regexp_replace(counterpartyName, '^\s+|\s+$', '', 'g')) > 0) WHERE r = 1),
fo AS (
  SELECT Name, asset_class,
         EXISTS (SELECT 1 FROM pd_points p WHERE regexp_replace(p.counterpartyName, '^\s+|\s+$', '', 'g') = f.Name
                 AND p.asset_class = f.asset_class) AS has_pd_curve FROM f),
i AS (SELECT DISTINCT regexp_replace(counterpartyName, '^\s+|\s+$', '', 'g') AS Name,
             counterpartyName || '.' || instrumentName AS k FROM instruments
      WHERE counterpartyName || '.' || instrumentName IS NOT NULL),
per AS (
  SELECT asset_class, has_pd_curve, count(DISTINCT fo.Name) AS n_issuers, count(DISTINCT i.k) AS n_instruments
  FROM fo LEFT JOIN i ON i.Name = fo.Name GROUP BY asset_class, has_pd_curve)
SELECT * FROM per
UNION ALL SELECT NULL, NULL, CAST(sum(n_issuers) AS BIGINT), CAST(sum(n_instruments) AS BIGINT) FROM per
