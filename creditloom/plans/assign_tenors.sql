-- Whole-month tenor (month-end rule) and years of every LGD point.
WITH t AS (
  SELECT line_no, counterpartyName || '.' || instrumentName AS Name,
         regexp_replace(lgdDate, '^\s+|\s+$', '', 'g') AS s FROM lgd_points),
d AS (
  SELECT *, coalesce(try_strptime(s, '%Y-%m-%d'), try_strptime(s, '%m/%d/%Y'))::DATE AS dd FROM t)
SELECT line_no, Name,
       CAST(12 * (year(dd) - 2025) + (month(dd) - 6) + CASE WHEN last_day(dd) = dd THEN 1 ELSE 0 END AS INTEGER) AS months,
       CASE WHEN dd IS NOT NULL
            THEN (12 * (year(dd) - 2025) + (month(dd) - 6) + CASE WHEN last_day(dd) = dd THEN 1 ELSE 0 END) / 12.0
            WHEN regexp_matches(s, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(s AS DOUBLE) END AS Years
FROM d
