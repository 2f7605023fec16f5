-- Distinct non-MBS issuers rows by PD cohort with implied class and default credit class.
WITH d AS (SELECT DISTINCT * EXCLUDE (line_no) FROM issuers WHERE asset_class <> 'AGENCYMBS'),
f AS (
  SELECT DISTINCT counterpartyName, asset_class,
         CASE WHEN upper(regexp_replace(ImpliedCreditClass, '^\s+|\s+$', '', 'g')) = 'TRUE' THEN 'True'
              WHEN upper(regexp_replace(ImpliedCreditClass, '^\s+|\s+$', '', 'g')) = 'FALSE' THEN 'False'
              WHEN ImpliedCreditClass IS NULL OR length(regexp_replace(ImpliedCreditClass, '^\s+|\s+$', '', 'g')) = 0 THEN 'True'
              ELSE ImpliedCreditClass END AS icc
  FROM pd_points)
SELECT d.counterpartyName AS Name, d.asset_class, f.icc IS NOT NULL AS has_pd_curve, f.icc AS ImpliedCreditClass,
       CASE WHEN f.icc = 'False' AND d.CreditClass IS NULL THEN 'CS15' ELSE d.CreditClass END AS CreditClass,
       RSQ, CountryCode, ZScoreModel, MPR, TransitionMatrix
FROM d LEFT JOIN f ON f.counterpartyName = d.counterpartyName AND f.asset_class = d.asset_class
