-- Repaired PD curves: cumulative PD made non-decreasing per issuer in tenor order.
WITH r AS (
  SELECT counterpartyName AS Name, asset_class, Years, pd, line_no,
         CAST(row_number() OVER (PARTITION BY counterpartyName, asset_class ORDER BY line_no) AS INTEGER) AS idx,
         NOT coalesce(Years > 0 AND pd >= 0 AND pd <= 1, false) AS invalid
  FROM pd_points),
v AS (
  SELECT *, row_number() OVER (PARTITION BY Name, asset_class ORDER BY Years, line_no) AS k,
         1 - pow(1 - pd, Years) AS c0 FROM r WHERE NOT invalid),
c AS (SELECT *, CASE WHEN k = 1 THEN least(c0, 1 - 1e-7) ELSE c0 END AS c FROM v),
l AS (
  SELECT *, max(c + least(1e-7, (1 - c) / 2)) OVER (PARTITION BY Name, asset_class ORDER BY Years, line_no
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lo
  FROM c),
p AS (
  SELECT *, 1 - pow(1 - CASE WHEN lo IS NULL THEN c ELSE greatest(lo, least(c, 1 - 1e-9)) END, 1 / Years) AS pd2
  FROM l)
SELECT Name, asset_class, idx AS ParameterSetIndex,
       CASE WHEN Years < 0.25 THEN 0.25 ELSE Years END AS Years, pd2 AS PD,
       abs(pd2 - pd) > 1e-8 AS adjusted, false AS invalid
FROM p
UNION ALL
SELECT Name, asset_class, idx, Years, pd, false, true FROM r WHERE invalid
