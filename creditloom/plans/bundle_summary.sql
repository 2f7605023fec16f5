-- Rows per asset class and role before and after removals, removed instrument keys, per-role totals.
WITH inst AS (
  SELECT *, counterpartyName || '.' || instrumentName AS Name,
         coalesce(try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                  try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'))::DATE AS mat
  FROM instruments),
matured AS (SELECT DISTINCT Name FROM inst WHERE mat < DATE '2025-06-30' AND Name IS NOT NULL),
removed AS (SELECT Name FROM matured UNION SELECT Name FROM inst WHERE SurvivalFactor = 0 AND Name IS NOT NULL),
fi AS (SELECT Name, arg_min(asset_class, line_no) AS cls FROM inst WHERE Name IS NOT NULL GROUP BY Name),
fs AS (SELECT counterpartyName, arg_min(asset_class, line_no) AS cls FROM issuers WHERE counterpartyName IS NOT NULL GROUP BY 1),
per AS (
  SELECT asset_class, 'issuers' AS role, count(*) AS n_input, count(*) AS n_kept, 0 AS n_removed_instruments FROM issuers GROUP BY 1
  UNION ALL SELECT asset_class, 'factor_loadings', count(*), count(*), 0 FROM factor_loadings GROUP BY 1
  UNION ALL SELECT asset_class, 'pd_points', count(*), count(*), 0 FROM pd_points GROUP BY 1
  UNION ALL
  SELECT asset_class, 'instruments', count(*), count(*) FILTER (WHERE Name IS NULL OR Name NOT IN (SELECT Name FROM removed)),
         count(DISTINCT Name) FILTER (WHERE Name IN (SELECT Name FROM removed)) FROM inst GROUP BY 1
  UNION ALL
  SELECT coalesce(fi.cls, 'unknown'), x.role, count(*),
         count(*) FILTER (WHERE x.Name IS NULL OR x.Name NOT IN (SELECT Name FROM matured)), 0
  FROM (SELECT 'lgd_points' AS role, counterpartyName || '.' || instrumentName AS Name FROM lgd_points
        UNION ALL SELECT 'cashflows', counterpartyName || '.' || instrumentName FROM cashflows
        UNION ALL SELECT 'coupon_payments', counterpartyName || '.' || instrumentName FROM coupon_payments) x
  LEFT JOIN fi ON fi.Name = x.Name GROUP BY 1, 2
  UNION ALL
  SELECT coalesce(fs.cls, 'unknown'), 'laggard_shares', count(*), count(*), 0
  FROM laggard_shares l LEFT JOIN fs ON fs.counterpartyName = l.counterpartyName GROUP BY 1)
SELECT asset_class, role, n_input, n_kept, CAST(n_removed_instruments AS BIGINT) AS n_removed_instruments FROM per
UNION ALL
SELECT NULL, role, sum(n_input), sum(n_kept), sum(n_removed_instruments) FROM per GROUP BY role
