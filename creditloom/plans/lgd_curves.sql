-- Mean-LGD and K term structures of live instruments with known type and issuer.
WITH inst AS (
  SELECT *, counterpartyName || '.' || instrumentName AS Name,
         coalesce(try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                  try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'))::DATE AS mat
  FROM instruments),
matured AS (SELECT DISTINCT Name FROM inst WHERE mat < DATE '2025-06-30' AND Name IS NOT NULL),
kept AS (
  SELECT DISTINCT i.Name,
         CASE WHEN instrumentType = 'Bullet' AND interestType = 'Fixed' THEN 'Bond'
              WHEN instrumentType = 'Bullet' AND interestType = 'Floating' THEN 'FRN'
              WHEN instrumentType = 'Amortising' AND interestType = 'Fixed' THEN 'AmortisingBond'
              WHEN instrumentType = 'Amortising' AND interestType = 'Floating' THEN 'AmortisingFRN' END AS Type,
         EXISTS (SELECT 1 FROM pd_points p WHERE p.counterpartyName = i.counterpartyName
                 AND p.asset_class = i.asset_class) AS has_pd_curve
  FROM inst i
  WHERE i.asset_class <> 'AGENCYMBS' AND i.Name IS NOT NULL
    AND EXISTS (SELECT 1 FROM issuers s WHERE s.counterpartyName = i.counterpartyName AND s.asset_class = i.asset_class)
    AND i.Name NOT IN (SELECT Name FROM matured)),
t AS (
  SELECT line_no, counterpartyName || '.' || instrumentName AS Name, lgd, lgdVariance,
         regexp_replace(lgdDate, '^\s+|\s+$', '', 'g') AS s FROM lgd_points),
d AS (SELECT *, coalesce(try_strptime(s, '%Y-%m-%d'), try_strptime(s, '%m/%d/%Y'))::DATE AS dd FROM t)
SELECT k.Name, k.Type, k.has_pd_curve,
       CAST(row_number() OVER (PARTITION BY k.Name, k.Type, k.has_pd_curve ORDER BY d.line_no) AS INTEGER) AS ParameterSetIndex,
       CASE WHEN dd IS NOT NULL
            THEN (12 * (year(dd) - 2025) + (month(dd) - 6) + CASE WHEN last_day(dd) = dd THEN 1 ELSE 0 END) / 12.0
            WHEN regexp_matches(s, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(s AS DOUBLE) END AS Years,
       d.lgd AS LGD, d.lgdVariance AS K
FROM d JOIN kept k ON k.Name = d.Name
WHERE k.Type IS NOT NULL
