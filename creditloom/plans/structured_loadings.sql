-- Factor weights of structured deals by family; agencies weigh all industries alike.
WITH own AS (
  SELECT dataType, PDTS, counterpartyId, counterpartyName AS Name, min(line_no) AS first
  FROM deal_counterparties WHERE PDTS IS NOT NULL AND counterpartyName IS NOT NULL GROUP BY ALL),
f AS (
  SELECT counterpartyId, factorName, factorCoefficient, min(line_no) AS line_no,
         (SELECT min(factorcode) FROM factor_codes c WHERE c.description = d.factorName) AS Code
  FROM deal_factors d GROUP BY ALL),
w AS (
  SELECT dataType, PDTS, Name, first, line_no, Code, factorCoefficient,
         CASE WHEN dataType = 'CLO' AND Code ILIKE '%N%' THEN 'industry'
              WHEN dataType IN ('ABS', 'RMBS') AND Code ILIKE '%RETGU%' THEN 'region'
              WHEN dataType IN ('ABS', 'RMBS') AND Code ILIKE '%RETPU%' THEN 'product'
              WHEN dataType = 'CMBS' AND Code ILIKE '%CREG%' THEN 'geography'
              WHEN dataType = 'CMBS' AND Code ILIKE '%CREP%' THEN 'property' END AS family
  FROM own JOIN f USING (counterpartyId))
SELECT dataType AS data_type, PDTS AS has_pd_curve, Name, family,
       CAST(row_number() OVER (PARTITION BY dataType, PDTS, Name, family ORDER BY first, line_no) AS INTEGER) AS ParameterSetIndex,
       Code, factorCoefficient AS Exposure
FROM w WHERE family IS NOT NULL
UNION ALL
SELECT 'AGENCY', PDTS, Name, 'industry', CAST(k AS INTEGER), 'N' || lpad(CAST(k AS VARCHAR), 2, '0'), 1.0::DOUBLE / 61
FROM (SELECT DISTINCT PDTS, Name FROM own WHERE dataType = 'AGENCY'), range(1, 62) r(k)
