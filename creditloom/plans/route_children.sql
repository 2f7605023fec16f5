-- Routing of loading, PD, LGD, principal and coupon rows to cohort and type.
WITH coh AS (
  SELECT DISTINCT counterpartyName, asset_class,
         EXISTS (SELECT 1 FROM pd_points p WHERE p.counterpartyName = i.counterpartyName AND p.asset_class = i.asset_class) AS has_pd_curve
  FROM issuers i),
res AS (
  SELECT DISTINCT * FROM (
    SELECT n.counterpartyName || '.' || n.instrumentName AS Name,
           CASE WHEN instrumentType = 'Bullet' AND interestType = 'Fixed' THEN 'Bond'
                WHEN instrumentType = 'Bullet' AND interestType = 'Floating' THEN 'FRN'
                WHEN instrumentType = 'Amortising' AND interestType = 'Fixed' THEN 'AmortisingBond'
                WHEN instrumentType = 'Amortising' AND interestType = 'Floating' THEN 'AmortisingFRN' END AS Type,
           c.has_pd_curve
    FROM instruments n JOIN coh c ON c.counterpartyName = n.counterpartyName AND c.asset_class = n.asset_class
    WHERE n.asset_class <> 'AGENCYMBS') WHERE Type IS NOT NULL AND Name IS NOT NULL)
SELECT 'loading' AS child, l.line_no, c.has_pd_curve, NULL::VARCHAR AS Type, c.has_pd_curve IS NOT NULL AS routed
FROM factor_loadings l LEFT JOIN coh c ON c.counterpartyName = l.counterpartyName AND c.asset_class = l.asset_class
UNION ALL SELECT 'pd', line_no, true, NULL, true FROM pd_points
UNION ALL
SELECT 'lgd', x.line_no, r.has_pd_curve, r.Type, r.Type IS NOT NULL
FROM lgd_points x LEFT JOIN res r ON r.Name = x.counterpartyName || '.' || x.instrumentName
UNION ALL
SELECT 'principal', x.line_no, r.has_pd_curve, r.Type, coalesce(r.Type IN ('AmortisingBond', 'AmortisingFRN'), false)
FROM cashflows x LEFT JOIN res r ON r.Name = x.counterpartyName || '.' || x.instrumentName
UNION ALL
SELECT 'coupon', x.line_no, r.has_pd_curve, r.Type, coalesce(r.Type = 'AmortisingBond', false)
FROM coupon_payments x LEFT JOIN res r ON r.Name = x.counterpartyName || '.' || x.instrumentName
