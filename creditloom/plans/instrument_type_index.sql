-- Distinct (Name, Type) over all instruments, pools typed MBS.
SELECT DISTINCT Name, Type FROM (
  SELECT counterpartyName || '.' || instrumentName AS Name,
         CASE WHEN asset_class = 'AGENCYMBS' THEN 'MBS'
              WHEN instrumentType = 'Bullet' AND interestType = 'Fixed' THEN 'Bond'
              WHEN instrumentType = 'Bullet' AND interestType = 'Floating' THEN 'FRN'
              WHEN instrumentType = 'Amortising' AND interestType = 'Fixed' THEN 'AmortisingBond'
              WHEN instrumentType = 'Amortising' AND interestType = 'Floating' THEN 'AmortisingFRN' END AS Type
  FROM instruments)
WHERE Name IS NOT NULL AND Type IS NOT NULL
