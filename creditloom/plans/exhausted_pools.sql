-- Agency pool rows and whether their survival factor is exactly zero.
SELECT line_no, counterpartyName || '.' || instrumentName AS Name, SurvivalFactor,
       coalesce(SurvivalFactor = 0, false) AS exhausted
FROM instruments WHERE asset_class = 'AGENCYMBS'
