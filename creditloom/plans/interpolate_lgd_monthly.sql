-- LGD and K of live amortising instruments interpolated onto a monthly grid.
WITH inst AS (
  SELECT *, counterpartyName || '.' || instrumentName AS Name,
         coalesce(try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                  try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'))::DATE AS mat
  FROM instruments),
matured AS (SELECT DISTINCT Name FROM inst WHERE mat < DATE '2025-06-30' AND Name IS NOT NULL),
targets AS (SELECT DISTINCT Name FROM inst WHERE instrumentType = 'Amortising' AND Name IS NOT NULL
            AND Name NOT IN (SELECT Name FROM matured)),
t AS (
  SELECT line_no, counterpartyName || '.' || instrumentName AS Name, lgd, lgdVariance,
         regexp_replace(lgdDate, '^\s+|\s+$', '', 'g') AS s FROM lgd_points),
d AS (SELECT *, coalesce(try_strptime(s, '%Y-%m-%d'), try_strptime(s, '%m/%d/%Y'))::DATE AS dd FROM t),
y AS (
  SELECT Name, line_no, lgd, lgdVariance,
         CASE WHEN dd IS NOT NULL
              THEN (12 * (year(dd) - 2025) + (month(dd) - 6) + CASE WHEN last_day(dd) = dd THEN 1 ELSE 0 END) / 12.0
              WHEN regexp_matches(s, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(s AS DOUBLE) END AS Years
  FROM d WHERE Name IN (SELECT Name FROM targets)),
pts AS (
  SELECT Name, Years, arg_max_null(lgd, line_no) AS LGD, arg_max_null(lgdVariance, line_no) AS K
  FROM y WHERE Years IS NOT NULL GROUP BY Name, Years),
seg AS (
  SELECT *, min(Years) OVER (PARTITION BY Name) AS y0, max(Years) OVER (PARTITION BY Name) AS y1,
         lead(Years) OVER (PARTITION BY Name ORDER BY Years) AS ny,
         lead(LGD) OVER (PARTITION BY Name ORDER BY Years) AS nl,
         lead(K) OVER (PARTITION BY Name ORDER BY Years) AS nk
  FROM pts),
grid AS (
  SELECT DISTINCT Name, y0, unnest(range(0, CAST(floor((y1 - y0 + 1e-9) * 12) AS BIGINT) + 1)) AS j FROM seg),
pick AS (
  SELECT g.Name, g.j, g.y0 + g.j / 12.0 AS gy,
         arg_max(struct_pack(Years := s.Years, LGD := s.LGD, K := s.K, ny := s.ny, nl := s.nl, nk := s.nk), s.Years) AS p
  FROM grid g JOIN seg s ON s.Name = g.Name AND ceil((s.Years - s.y0 - 1e-9) * 12) <= g.j
  GROUP BY g.Name, g.j, g.y0)
SELECT Name, CAST(j + 1 AS INTEGER) AS ParameterSetIndex, gy AS Years,
       CASE WHEN abs(gy - p.Years) <= 1e-9 THEN p.LGD
            ELSE p.LGD + (p.nl - p.LGD) * (gy - p.Years) / (p.ny - p.Years) END AS LGD,
       CASE WHEN abs(gy - p.Years) <= 1e-9 THEN p.K
            ELSE p.K + (p.nk - p.K) * (gy - p.Years) / (p.ny - p.Years) END AS K
FROM pick
