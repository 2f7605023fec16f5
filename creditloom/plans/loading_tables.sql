-- Loadings of known issuers per family, indexed by code and normalised to one.
WITH d AS (
  SELECT counterpartyName, asset_class, factors, weights, min(line_no) AS line_no
  FROM factor_loadings l
  WHERE EXISTS (SELECT 1 FROM issuers s WHERE s.counterpartyName = l.counterpartyName AND s.asset_class = l.asset_class)
  GROUP BY ALL),
f AS (SELECT * FROM (SELECT *, CASE WHEN asset_class = 'GC' AND contains(factors, 'N') THEN 'industry'
              WHEN asset_class = 'GCCRE' AND contains(factors, 'CREG') THEN 'geography'
              WHEN asset_class = 'GCCRE' AND contains(factors, 'CREP') THEN 'property'
              WHEN asset_class = 'GCRETAIL' AND contains(factors, 'RETGU') THEN 'region'
              WHEN asset_class = 'GCRETAIL' AND contains(factors, 'RETPU') THEN 'product' END AS family FROM d) WHERE family IS NOT NULL),
g AS (
  SELECT *, coalesce(sum(weights) OVER w, 0) AS T, bool_or(weights < 0) OVER w AS neg,
         weights IS NOT NULL AND line_no = last(CASE WHEN weights IS NOT NULL THEN line_no END IGNORE NULLS)
           OVER (PARTITION BY counterpartyName, family ORDER BY factors, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS is_last
  FROM f WINDOW w AS (PARTITION BY counterpartyName, family)),
h AS (SELECT *, sum(CASE WHEN NOT is_last THEN weights / nullif(T, 0) END) OVER (PARTITION BY counterpartyName, family) AS others FROM g)
SELECT counterpartyName AS Name, asset_class, family,
       CAST(row_number() OVER (PARTITION BY counterpartyName, family ORDER BY factors, line_no) AS INTEGER) AS ParameterSetIndex,
       factors AS Code,
       CASE WHEN is_last THEN 1 - coalesce(others, 0) ELSE weights / nullif(T, 0) END AS Exposure
FROM h WHERE NOT (coalesce(neg, false) OR T <= 0)
