-- A fallback object name per (Name, Type) of the type index.
WITH idx AS (
  SELECT DISTINCT Name, Type FROM (
    SELECT counterpartyName || '.' || instrumentName AS Name,
           CASE WHEN asset_class = 'AGENCYMBS' THEN 'MBS'
                WHEN instrumentType = 'Bullet' AND interestType = 'Fixed' THEN 'Bond'
                WHEN instrumentType = 'Bullet' AND interestType = 'Floating' THEN 'FRN'
                WHEN instrumentType = 'Amortising' AND interestType = 'Fixed' THEN 'AmortisingBond'
                WHEN instrumentType = 'Amortising' AND interestType = 'Floating' THEN 'AmortisingFRN' END AS Type
    FROM instruments) WHERE Name IS NOT NULL AND Type IS NOT NULL),
s AS (SELECT Name, Type,
             regexp_replace(regexp_replace(reverse(split_part(reverse(Name), '.', 1)), '^\s+|\s+$', '', 'g'),
                            '[^A-Za-z0-9_]', '_', 'g') AS safe FROM idx)
SELECT Name, Type,
       CASE WHEN length(safe) = 0 THEN Type
            WHEN NOT regexp_matches(safe, '^[A-Za-z]') THEN Type || '_' || safe
            ELSE safe END AS safe_name
FROM s
