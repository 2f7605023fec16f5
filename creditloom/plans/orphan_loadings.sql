-- Loading rows whose issuer (same name and class) is unknown.
SELECT line_no, counterpartyName AS Name, asset_class, factors AS Code, weights AS weight
FROM factor_loadings l
WHERE NOT EXISTS (SELECT 1 FROM issuers s WHERE s.counterpartyName = l.counterpartyName AND s.asset_class = l.asset_class)
