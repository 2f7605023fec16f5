-- Corporate issuers rows and whether their firm id is in the factor model.
WITH f AS (SELECT DISTINCT CASE WHEN length(replace(pid, 'PID_', '')) < 6 THEN lpad(replace(pid, 'PID_', ''), 6, '0') ELSE replace(pid, 'PID_', '') END AS p FROM firm_factors)
SELECT line_no, counterpartyName AS Name, CASE WHEN length(replace(i.pid, 'PID_', '')) < 6 THEN lpad(replace(i.pid, 'PID_', ''), 6, '0') ELSE replace(i.pid, 'PID_', '') END AS pid,
       EXISTS (SELECT 1 FROM f WHERE f.p = CASE WHEN length(replace(i.pid, 'PID_', '')) < 6 THEN lpad(replace(i.pid, 'PID_', ''), 6, '0') ELSE replace(i.pid, 'PID_', '') END) AS public
FROM issuers i WHERE asset_class = 'GC'
