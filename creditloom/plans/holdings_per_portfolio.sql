-- Non-null assets per plain portfolio after removals, with a total row.
WITH inst AS (
  SELECT counterpartyName || '.' || instrumentName AS Name, SurvivalFactor,
         coalesce(try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                  try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'))::DATE AS mat
  FROM instruments),
removed AS (SELECT DISTINCT Name FROM inst WHERE Name IS NOT NULL AND (mat < DATE '2025-06-30' OR SurvivalFactor = 0)),
plain AS (
  SELECT portfolioName AS Name,
         CAST(row_number() OVER (PARTITION BY portfolioName ORDER BY line_no) AS INTEGER) AS ParameterSetIndex,
         Asset, Weights AS Weight, CurrencyHedge, line_no
  FROM (SELECT *, counterpartyName || '.' || instrumentName AS Asset FROM holdings WHERE folder = 'portfolio') h
  WHERE Asset IS NULL OR Asset NOT IN (SELECT Name FROM removed))
SELECT Name, count(Asset) AS n_assets FROM plain GROUP BY Name
UNION ALL SELECT NULL, count(Asset) FROM plain
