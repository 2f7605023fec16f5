-- Corporate issuer attributes after the enrichment waterfall, per distinct issuers row.
WITH latest AS (
  SELECT p, arg_max_null(struct_pack(rsq := RSQ, cc := cc), line_no) AS m FROM (
    SELECT CASE WHEN length(replace(pid, 'PID_', '')) < 6 THEN lpad(replace(pid, 'PID_', ''), 6, '0') ELSE replace(pid, 'PID_', '') END AS p, RSQ, line_no, coalesce(CASE WHEN cwgt30 = 1 THEN 'C30' END, CASE WHEN cwgt29 = 1 THEN 'C29' END, CASE WHEN cwgt28 = 1 THEN 'C28' END, CASE WHEN cwgt27 = 1 THEN 'C27' END, CASE WHEN cwgt26 = 1 THEN 'C26' END, CASE WHEN cwgt25 = 1 THEN 'C25' END, CASE WHEN cwgt24 = 1 THEN 'C24' END, CASE WHEN cwgt23 = 1 THEN 'C23' END, CASE WHEN cwgt22 = 1 THEN 'C22' END, CASE WHEN cwgt21 = 1 THEN 'C21' END, CASE WHEN cwgt20 = 1 THEN 'C20' END, CASE WHEN cwgt19 = 1 THEN 'C19' END, CASE WHEN cwgt18 = 1 THEN 'C18' END, CASE WHEN cwgt17 = 1 THEN 'C17' END, CASE WHEN cwgt16 = 1 THEN 'C16' END, CASE WHEN cwgt15 = 1 THEN 'C15' END, CASE WHEN cwgt14 = 1 THEN 'C14' END, CASE WHEN cwgt13 = 1 THEN 'C13' END, CASE WHEN cwgt12 = 1 THEN 'C12' END, CASE WHEN cwgt11 = 1 THEN 'C11' END, CASE WHEN cwgt10 = 1 THEN 'C10' END, CASE WHEN cwgt9 = 1 THEN 'C09' END, CASE WHEN cwgt8 = 1 THEN 'C08' END, CASE WHEN cwgt7 = 1 THEN 'C07' END, CASE WHEN cwgt6 = 1 THEN 'C06' END, CASE WHEN cwgt5 = 1 THEN 'C05' END, CASE WHEN cwgt4 = 1 THEN 'C04' END, CASE WHEN cwgt3 = 1 THEN 'C03' END, CASE WHEN cwgt2 = 1 THEN 'C02' END, CASE WHEN cwgt1 = 1 THEN 'C01' END) AS cc FROM firm_factors) GROUP BY p),
gc AS (
  SELECT DISTINCT * EXCLUDE (line_no), CASE WHEN length(replace(i.pid, 'PID_', '')) < 6 THEN lpad(replace(i.pid, 'PID_', ''), 6, '0') ELSE replace(i.pid, 'PID_', '') END AS pn FROM issuers i WHERE asset_class = 'GC'),
j AS (
  SELECT gc.*, l.p IS NOT NULL AS public, l.m.rsq AS model_rsq, l.m.cc AS model_country
  FROM gc LEFT JOIN latest l ON l.p = gc.pn),
a AS (
  SELECT j.*, CASE WHEN public THEN model_country ELSE CountryCode END AS cc1,
         (SELECT min(Region) FROM factor_codes fc WHERE fc.factorcode = j.model_country) AS region
  FROM j),
b AS (
  SELECT a.*,
         CASE WHEN public AND regexp_matches(ZScoreModel, '^(na|row|eur)', 'i')
              THEN CASE WHEN region IS NULL THEN NULL
                        ELSE regexp_replace(ZScoreModel, '^(na|row|eur)', region, 'i') END
              ELSE ZScoreModel END AS zs,
         CASE WHEN public AND RSQ IS NULL THEN model_rsq ELSE RSQ END AS rsq_model,
         coalesce(cc1, (SELECT min(factorcode) FROM factor_codes fc WHERE fc.TwoLetterCode = a.country)) AS cc2
  FROM a)
SELECT counterpartyName AS Name, pn AS pid, public, cc2 AS CountryCode, zs AS ZScoreModel,
       coalesce(rsq_model, 0.159719318) AS RSQ, CreditClass, securityType
FROM b
