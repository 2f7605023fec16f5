-- Loadings normalised to sum to one per (issuer, class, family); last non-null row takes the residual.
WITH f AS (
  SELECT * FROM (SELECT *, CASE WHEN asset_class = 'GC' AND contains(factors, 'N') THEN 'industry'
              WHEN asset_class = 'GCCRE' AND contains(factors, 'CREG') THEN 'geography'
              WHEN asset_class = 'GCCRE' AND contains(factors, 'CREP') THEN 'property'
              WHEN asset_class = 'GCRETAIL' AND contains(factors, 'RETGU') THEN 'region'
              WHEN asset_class = 'GCRETAIL' AND contains(factors, 'RETPU') THEN 'product' END AS family FROM factor_loadings) WHERE family IS NOT NULL),
g AS (
  SELECT *, coalesce(sum(weights) OVER w, 0) AS T, bool_or(weights < 0) OVER w AS neg,
         weights IS NOT NULL AND line_no = last(CASE WHEN weights IS NOT NULL THEN line_no END IGNORE NULLS)
           OVER (PARTITION BY counterpartyName, asset_class, family ORDER BY factors, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS is_last
  FROM f WINDOW w AS (PARTITION BY counterpartyName, asset_class, family)),
h AS (SELECT *, sum(CASE WHEN NOT is_last THEN weights / nullif(T, 0) END) OVER (PARTITION BY counterpartyName, asset_class, family) AS others FROM g)
SELECT line_no, counterpartyName AS Name, family,
       CASE WHEN neg OR T <= 0 THEN NULL WHEN is_last THEN 1 - coalesce(others, 0) ELSE weights / nullif(T, 0) END AS Exposure,
       coalesce(neg, false) OR T <= 0 AS violation
FROM h
