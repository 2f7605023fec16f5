-- Child rows deleted with matured instruments (any child) or exhausted pools (holdings only).
WITH inst AS (
  SELECT counterpartyName || '.' || instrumentName AS Name, SurvivalFactor,
         coalesce(try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                  try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'))::DATE AS mat
  FROM instruments),
matured AS (SELECT DISTINCT Name FROM inst WHERE mat < DATE '2025-06-30' AND Name IS NOT NULL),
exhausted AS (SELECT DISTINCT Name FROM inst WHERE SurvivalFactor = 0 AND Name IS NOT NULL),
kids AS (
  SELECT 'lgd_points' AS child, line_no, counterpartyName || '.' || instrumentName AS Name FROM lgd_points
  UNION ALL SELECT 'cashflows', line_no, counterpartyName || '.' || instrumentName FROM cashflows
  UNION ALL SELECT 'coupon_payments', line_no, counterpartyName || '.' || instrumentName FROM coupon_payments
  UNION ALL SELECT 'holdings', line_no, counterpartyName || '.' || instrumentName FROM holdings)
SELECT k.child, k.line_no, k.Name,
       CASE WHEN m.Name IS NOT NULL THEN 'matured' ELSE 'exhausted' END AS reason
FROM kids k LEFT JOIN matured m ON m.Name = k.Name LEFT JOIN exhausted e ON e.Name = k.Name
WHERE m.Name IS NOT NULL OR (k.child = 'holdings' AND e.Name IS NOT NULL)
