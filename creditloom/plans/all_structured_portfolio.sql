-- Every structured holding as one portfolio, unless its assets equal those of the sourced rows.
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
  FROM src WHERE source IS NOT NULL),
a AS (SELECT DISTINCT Asset FROM src WHERE Asset IS NOT NULL),
b AS (SELECT DISTINCT Asset FROM sp WHERE Asset IS NOT NULL),
differ AS (SELECT (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
                + (SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)) > 0 AS d)
SELECT 'All_Structured' AS Name, CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS ParameterSetIndex,
       Asset, Weight, CurrencyHedge
FROM src WHERE (SELECT d FROM differ)
