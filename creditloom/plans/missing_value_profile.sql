-- Per instrument column: instruments missing a value and the first ten of their names.
WITH f AS (
  SELECT * FROM (
    SELECT *, counterpartyName || '.' || instrumentName AS Name,
           row_number() OVER (PARTITION BY counterpartyName || '.' || instrumentName ORDER BY line_no) AS r
    FROM instruments WHERE counterpartyName || '.' || instrumentName IS NOT NULL) WHERE r = 1),
blank(v) AS (SELECT 1),
cells AS (
  SELECT 'instrumentType' AS col, Name, line_no, coalesce(length(regexp_replace(instrumentType, '^\s+|\s+$', '', 'g')) = 0, true) AS miss FROM f
  UNION ALL SELECT 'interestType', Name, line_no, coalesce(length(regexp_replace(interestType, '^\s+|\s+$', '', 'g')) = 0, true) FROM f
  UNION ALL SELECT 'Economy', Name, line_no, coalesce(length(regexp_replace(Economy, '^\s+|\s+$', '', 'g')) = 0, true) FROM f
  UNION ALL SELECT 'MaturityDate', Name, line_no, coalesce(length(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g')) = 0, true) FROM f
  UNION ALL SELECT 'Coupon', Name, line_no, Coupon IS NULL FROM f
  UNION ALL SELECT 'CouponFrequency', Name, line_no, coalesce(length(regexp_replace(CouponFrequency, '^\s+|\s+$', '', 'g')) = 0, true) FROM f
  UNION ALL SELECT 'Margin', Name, line_no, Margin IS NULL FROM f
  UNION ALL SELECT 'RBCFactors', Name, line_no, coalesce(length(regexp_replace(RBCFactors, '^\s+|\s+$', '', 'g')) = 0, true) FROM f
  UNION ALL SELECT 'SurvivalFactor', Name, line_no, SurvivalFactor IS NULL FROM f),
cols(col) AS (VALUES ('instrumentType'), ('interestType'), ('Economy'), ('MaturityDate'), ('Coupon'),
                     ('CouponFrequency'), ('Margin'), ('RBCFactors'), ('SurvivalFactor'))
SELECT c.col AS "column", CAST(count(x.Name) AS BIGINT) AS n_missing,
       coalesce(list(x.Name ORDER BY x.line_no) FILTER (WHERE x.rk <= 10), []::VARCHAR[]) AS sample
FROM cols c LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY col ORDER BY line_no) AS rk
                       FROM cells WHERE miss) x ON x.col = c.col
GROUP BY c.col
