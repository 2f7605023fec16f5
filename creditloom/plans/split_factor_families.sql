-- Loading rows whose code belongs to a family of their asset class.
SELECT * FROM (
  SELECT line_no, counterpartyName AS Name, asset_class, factors AS Code,
         CASE WHEN asset_class = 'GC' AND contains(factors, 'N') THEN 'industry'
              WHEN asset_class = 'GCCRE' AND contains(factors, 'CREG') THEN 'geography'
              WHEN asset_class = 'GCCRE' AND contains(factors, 'CREP') THEN 'property'
              WHEN asset_class = 'GCRETAIL' AND contains(factors, 'RETGU') THEN 'region'
              WHEN asset_class = 'GCRETAIL' AND contains(factors, 'RETPU') THEN 'product' END AS family
  FROM factor_loadings) WHERE family IS NOT NULL
