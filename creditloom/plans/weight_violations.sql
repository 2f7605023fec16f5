-- Negative loadings and payments, and loading groups whose total is not positive.
SELECT 'factor_loadings' AS "table", 'negative' AS finding, line_no, counterpartyName AS Name, NULL::VARCHAR AS family
FROM factor_loadings WHERE weights < 0
UNION ALL
SELECT 'cashflows', 'negative', line_no, counterpartyName || '.' || instrumentName, NULL FROM cashflows WHERE cashflowAmount < 0
UNION ALL
SELECT 'coupon_payments', 'negative', line_no, counterpartyName || '.' || instrumentName, NULL FROM coupon_payments WHERE PaymentAmount < 0
UNION ALL
SELECT 'factor_loadings', 'non_positive_total', NULL, counterpartyName, family
FROM (SELECT *, CASE WHEN asset_class = 'GC' AND contains(factors, 'N') THEN 'industry'
              WHEN asset_class = 'GCCRE' AND contains(factors, 'CREG') THEN 'geography'
              WHEN asset_class = 'GCCRE' AND contains(factors, 'CREP') THEN 'property'
              WHEN asset_class = 'GCRETAIL' AND contains(factors, 'RETGU') THEN 'region'
              WHEN asset_class = 'GCRETAIL' AND contains(factors, 'RETPU') THEN 'product' END AS family FROM factor_loadings) WHERE family IS NOT NULL
GROUP BY counterpartyName, asset_class, family HAVING sum(weights) <= 0
