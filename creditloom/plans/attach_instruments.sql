-- Instrument names whose parent is a known issuer name (both trimmed).
WITH n AS (SELECT DISTINCT counterpartyName || '.' || instrumentName AS Name FROM instruments
           WHERE counterpartyName || '.' || instrumentName IS NOT NULL),
p AS (SELECT Name, split_part(Name, '.', 1) AS parent,
             reverse(split_part(reverse(Name), '.', 1)) AS local_id FROM n),
iss AS (SELECT DISTINCT regexp_replace(counterpartyName, '^\s+|\s+$', '', 'g') AS t FROM issuers)
SELECT Name, parent, local_id FROM p
WHERE EXISTS (SELECT 1 FROM iss WHERE iss.t = regexp_replace(p.parent, '^\s+|\s+$', '', 'g') AND length(iss.t) > 0)
