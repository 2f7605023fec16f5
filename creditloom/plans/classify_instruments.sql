-- Type and pricing curve of every instruments row.
SELECT line_no, counterpartyName || '.' || instrumentName AS Name,
       CASE WHEN asset_class = 'AGENCYMBS' THEN 'MBS'
            WHEN instrumentType = 'Bullet' AND interestType = 'Fixed' THEN 'Bond'
            WHEN instrumentType = 'Bullet' AND interestType = 'Floating' THEN 'FRN'
            WHEN instrumentType = 'Amortising' AND interestType = 'Fixed' THEN 'AmortisingBond'
            WHEN instrumentType = 'Amortising' AND interestType = 'Floating' THEN 'AmortisingFRN' END AS Type,
       Economy || '.NominalYieldCurves.NominalYieldCurve' AS PricingCurve
FROM instruments
