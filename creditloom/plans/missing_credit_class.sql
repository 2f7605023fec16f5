-- Non-MBS issuers rows without a credit class, with their PD cohort.
SELECT line_no, counterpartyName AS Name, asset_class,
       EXISTS (SELECT 1 FROM pd_points p WHERE p.counterpartyName = i.counterpartyName AND p.asset_class = i.asset_class) AS has_pd_curve
FROM issuers i WHERE CreditClass IS NULL AND asset_class <> 'AGENCYMBS'
