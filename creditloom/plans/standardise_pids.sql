-- Raw and normalised firm ids of issuers and factor-model rows.
SELECT 'issuers' AS source, line_no, pid AS pid_raw, CASE WHEN length(replace(pid, 'PID_', '')) < 6 THEN lpad(replace(pid, 'PID_', ''), 6, '0') ELSE replace(pid, 'PID_', '') END AS pid FROM issuers
UNION ALL
SELECT 'firm_factors', line_no, pid, CASE WHEN length(replace(pid, 'PID_', '')) < 6 THEN lpad(replace(pid, 'PID_', ''), 6, '0') ELSE replace(pid, 'PID_', '') END FROM firm_factors
