-- Live instrument terms per type with cohort, pricing curve and within-name index.
WITH inst AS (
  SELECT *, counterpartyName || '.' || instrumentName AS Name,
         coalesce(try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                  try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'))::DATE AS mat
  FROM instruments),
matured AS (SELECT DISTINCT Name FROM inst WHERE mat < DATE '2025-06-30' AND Name IS NOT NULL),
d AS (
  SELECT counterpartyName, instrumentName, asset_class, instrumentType, interestType, Economy,
         MaturityDate, Coupon, CouponFrequency, Margin, RBCFactors, SurvivalFactor, min(line_no) AS line_no
  FROM instruments WHERE asset_class <> 'AGENCYMBS'
  GROUP BY ALL),
typed AS (
  SELECT d.*, d.counterpartyName || '.' || d.instrumentName AS Name,
         CASE WHEN instrumentType = 'Bullet' AND interestType = 'Fixed' THEN 'Bond'
              WHEN instrumentType = 'Bullet' AND interestType = 'Floating' THEN 'FRN'
              WHEN instrumentType = 'Amortising' AND interestType = 'Fixed' THEN 'AmortisingBond'
              WHEN instrumentType = 'Amortising' AND interestType = 'Floating' THEN 'AmortisingFRN' END AS Type,
         EXISTS (SELECT 1 FROM pd_points p WHERE p.counterpartyName = d.counterpartyName
                 AND p.asset_class = d.asset_class) AS has_pd_curve
  FROM d
  WHERE EXISTS (SELECT 1 FROM issuers s WHERE s.counterpartyName = d.counterpartyName
                AND s.asset_class = d.asset_class))
SELECT Name, Type, has_pd_curve,
       CAST(row_number() OVER (PARTITION BY Name, Type ORDER BY line_no) AS INTEGER) AS ParameterSetIndex,
       Economy, Economy || '.NominalYieldCurves.NominalYieldCurve' AS PricingCurve,
       coalesce(try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'))::DATE AS MaturityDate,
       Coupon, CouponFrequency, Margin, RBCFactors
FROM typed
WHERE Type IS NOT NULL AND Name NOT IN (SELECT Name FROM matured)
