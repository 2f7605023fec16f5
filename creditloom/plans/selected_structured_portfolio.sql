-- The structured sources together as one portfolio, when two or more have rows.
WITH src AS (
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
  FROM src WHERE source IS NOT NULL)
SELECT 'All_Structured_Selected' AS Name, CAST(row_number() OVER (ORDER BY rk, line_no) AS INTEGER) AS ParameterSetIndex,
       Asset, Weight, CurrencyHedge
FROM sp WHERE (SELECT count(DISTINCT Name) FROM sp) >= 2
