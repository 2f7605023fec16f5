-- Every instruments row with its parsed maturity and the matured flag.
SELECT line_no, counterpartyName || '.' || instrumentName AS Name,
       coalesce(try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'))::DATE AS MaturityDate,
       coalesce(coalesce(try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                         try_strptime(regexp_replace(MaturityDate, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'))::DATE
                < DATE '2025-06-30', false) AS matured
FROM instruments
