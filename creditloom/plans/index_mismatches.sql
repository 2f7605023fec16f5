-- Names whose row count differs from their number of distinct codes.
SELECT counterpartyName AS Name, count(*) AS max_index, count(DISTINCT factors) AS distinct_codes
FROM factor_loadings WHERE counterpartyName IS NOT NULL
GROUP BY counterpartyName HAVING count(*) <> count(DISTINCT factors)
