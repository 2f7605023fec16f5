-- First issuers row per trimmed non-blank name.
SELECT Name, line_no, asset_class, pid, CreditClass, RSQ FROM (
  SELECT *, regexp_replace(counterpartyName, '^\s+|\s+$', '', 'g') AS Name,
         row_number() OVER (PARTITION BY regexp_replace(counterpartyName, '^\s+|\s+$', '', 'g') ORDER BY line_no) AS r
  FROM issuers WHERE length(regexp_replace(counterpartyName, '^\s+|\s+$', '', 'g')) > 0)
WHERE r = 1
