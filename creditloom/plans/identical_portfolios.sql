-- Pairs of differently named portfolios holding the same set of triples.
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
  WHERE Asset IS NULL OR Asset NOT IN (SELECT Name FROM removed)), src AS (
  SELECT line_no, counterpartyName || '.' || instrumentName AS Asset, Weights AS Weight, CurrencyHedge,
         CASE WHEN upper(folder) IN ('GCP_CLO', 'GC_MERGED') THEN 'Agency_CMBS'
              WHEN upper(regexp_replace(folder, '(?i)_PDTS', '', 'g')) = 'GCP_CLO' THEN 'Structured_CLO'
              WHEN upper(regexp_replace(folder, '(?i)_PDTS', '', 'g')) = 'GCP_CRE' THEN 'Structured_CRE'
              WHEN upper(regexp_replace(folder, '(?i)_PDTS', '', 'g')) = 'GCP_RETAIL' THEN 'Structured_RETAIL' END AS source
  FROM holdings WHERE folder <> 'portfolio'),
sp AS (
  SELECT source AS Name, CAST(row_number() OVER (PARTITION BY source ORDER BY line_no) AS INTEGER) AS ParameterSetIndex,
         Asset, Weight, CurrencyHedge, line_no,
         CASE source WHEN 'Agency_CMBS' THEN 0 WHEN 'Structured_CLO' THEN 1 WHEN 'Structured_CRE' THEN 2 ELSE 3 END AS rk
  FROM src WHERE source IS NOT NULL),
h AS (SELECT DISTINCT Name, Asset, Weight, CurrencyHedge FROM (
        SELECT Name, Asset, Weight, CurrencyHedge FROM plain UNION ALL SELECT Name, Asset, Weight, CurrencyHedge FROM sp)
      WHERE Name IS NOT NULL),
n AS (SELECT Name, count(*) AS k FROM h GROUP BY Name),
m AS (
  SELECT x.Name AS a, y.Name AS b, count(*) AS k FROM h x JOIN h y
    ON x.Name < y.Name AND x.Asset IS NOT DISTINCT FROM y.Asset AND x.Weight IS NOT DISTINCT FROM y.Weight
   AND x.CurrencyHedge IS NOT DISTINCT FROM y.CurrencyHedge
  GROUP BY 1, 2)
SELECT m.a AS Name_a, m.b AS Name_b, m.k AS n_triples
FROM m JOIN n na ON na.Name = m.a JOIN n nb ON nb.Name = m.b WHERE m.k = na.k AND m.k = nb.k
