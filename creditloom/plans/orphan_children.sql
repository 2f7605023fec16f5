-- Per child table: rows, rows with an unknown parent and distinct unknown parent keys.
WITH iss AS (SELECT DISTINCT counterpartyName AS k FROM issuers WHERE counterpartyName IS NOT NULL),
ins AS (SELECT DISTINCT counterpartyName || '.' || instrumentName AS k FROM instruments WHERE counterpartyName || '.' || instrumentName IS NOT NULL),
c AS (
  SELECT 'instruments' AS child, counterpartyName AS k, 'i' AS p FROM instruments
  UNION ALL SELECT 'factor_loadings', counterpartyName, 'i' FROM factor_loadings
  UNION ALL SELECT 'pd_points', counterpartyName, 'i' FROM pd_points
  UNION ALL SELECT 'laggard_shares', counterpartyName, 'i' FROM laggard_shares
  UNION ALL SELECT 'lgd_points', counterpartyName || '.' || instrumentName, 'n' FROM lgd_points
  UNION ALL SELECT 'cashflows', counterpartyName || '.' || instrumentName, 'n' FROM cashflows
  UNION ALL SELECT 'coupon_payments', counterpartyName || '.' || instrumentName, 'n' FROM coupon_payments
  UNION ALL SELECT 'holdings', counterpartyName || '.' || instrumentName, 'n' FROM holdings),
o AS (
  SELECT child, k, CASE WHEN p = 'i' THEN k IS NULL OR k NOT IN (SELECT k FROM iss)
                        ELSE k IS NULL OR k NOT IN (SELECT k FROM ins) END AS orphan FROM c)
SELECT child, count(*) AS n_rows, count(*) FILTER (WHERE orphan) AS n_orphans,
       count(DISTINCT k) FILTER (WHERE orphan) AS n_orphan_keys
FROM o GROUP BY child
