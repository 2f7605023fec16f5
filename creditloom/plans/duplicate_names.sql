-- Distinct issuers rows whose name is shared with another distinct row.
WITH d AS (SELECT DISTINCT * EXCLUDE (line_no) FROM issuers),
c AS (SELECT counterpartyName, count(*) AS n FROM d WHERE counterpartyName IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT d.counterpartyName AS Name, asset_class, pid, CreditClass, RSQ, c.n AS n_variants
FROM d JOIN c ON c.counterpartyName = d.counterpartyName
