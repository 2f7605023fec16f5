-- Write position of repaired PD rows: by Name, asset class, then numeric index.
WITH r AS (
  SELECT counterpartyName AS Name, asset_class,
         CAST(row_number() OVER (PARTITION BY counterpartyName, asset_class ORDER BY line_no) AS INTEGER) AS ParameterSetIndex
  FROM pd_points)
SELECT Name, asset_class, ParameterSetIndex,
       row_number() OVER (ORDER BY Name NULLS FIRST, asset_class NULLS FIRST, ParameterSetIndex) AS position
FROM r
