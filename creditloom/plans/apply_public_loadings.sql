-- Model industry weights replacing loadings of public issuers that ask for imputation.
WITH nullf AS (
  SELECT DISTINCT counterpartyName AS Name FROM factor_loadings l
  WHERE asset_class = 'GC' AND factors IS NULL
    AND counterpartyName IN (SELECT counterpartyName FROM issuers WHERE asset_class = 'GC')),
firms AS (SELECT *, CASE WHEN length(replace(pid, 'PID_', '')) < 6 THEN lpad(replace(pid, 'PID_', ''), 6, '0') ELSE replace(pid, 'PID_', '') END AS p FROM firm_factors),
chosen AS (
  SELECT DISTINCT i.counterpartyName AS Name, CASE WHEN length(replace(i.pid, 'PID_', '')) < 6 THEN lpad(replace(i.pid, 'PID_', ''), 6, '0') ELSE replace(i.pid, 'PID_', '') END AS pn, i.securityType
  FROM issuers i
  WHERE asset_class = 'GC' AND counterpartyName IN (SELECT Name FROM nullf)
    AND EXISTS (SELECT 1 FROM firms f WHERE f.p = CASE WHEN length(replace(i.pid, 'PID_', '')) < 6 THEN lpad(replace(i.pid, 'PID_', ''), 6, '0') ELSE replace(i.pid, 'PID_', '') END)),
pairs AS (SELECT c.Name, c.securityType, f.* FROM chosen c JOIN firms f ON f.p = c.pn),
means AS (
  SELECT securityType, avg(RSQ) AS RSQ, avg(iwgt1) AS iwgt1, avg(iwgt2) AS iwgt2, avg(iwgt3) AS iwgt3, avg(iwgt4) AS iwgt4, avg(iwgt5) AS iwgt5, avg(iwgt6) AS iwgt6, avg(iwgt7) AS iwgt7, avg(iwgt8) AS iwgt8, avg(iwgt9) AS iwgt9, avg(iwgt10) AS iwgt10, avg(iwgt11) AS iwgt11, avg(iwgt12) AS iwgt12, avg(iwgt13) AS iwgt13, avg(iwgt14) AS iwgt14, avg(iwgt15) AS iwgt15, avg(iwgt16) AS iwgt16, avg(iwgt17) AS iwgt17, avg(iwgt18) AS iwgt18, avg(iwgt19) AS iwgt19, avg(iwgt20) AS iwgt20, avg(iwgt21) AS iwgt21, avg(iwgt22) AS iwgt22, avg(iwgt23) AS iwgt23, avg(iwgt24) AS iwgt24, avg(iwgt25) AS iwgt25, avg(iwgt26) AS iwgt26, avg(iwgt27) AS iwgt27, avg(iwgt28) AS iwgt28, avg(iwgt29) AS iwgt29, avg(iwgt30) AS iwgt30, avg(iwgt31) AS iwgt31, avg(iwgt32) AS iwgt32, avg(iwgt33) AS iwgt33, avg(iwgt34) AS iwgt34, avg(iwgt35) AS iwgt35, avg(iwgt36) AS iwgt36, avg(iwgt37) AS iwgt37, avg(iwgt38) AS iwgt38, avg(iwgt39) AS iwgt39, avg(iwgt40) AS iwgt40, avg(iwgt41) AS iwgt41, avg(iwgt42) AS iwgt42, avg(iwgt43) AS iwgt43, avg(iwgt44) AS iwgt44, avg(iwgt45) AS iwgt45, avg(iwgt46) AS iwgt46, avg(iwgt47) AS iwgt47, avg(iwgt48) AS iwgt48, avg(iwgt49) AS iwgt49, avg(iwgt50) AS iwgt50, avg(iwgt51) AS iwgt51, avg(iwgt52) AS iwgt52, avg(iwgt53) AS iwgt53, avg(iwgt54) AS iwgt54, avg(iwgt55) AS iwgt55, avg(iwgt56) AS iwgt56, avg(iwgt57) AS iwgt57, avg(iwgt58) AS iwgt58, avg(iwgt59) AS iwgt59, avg(iwgt60) AS iwgt60, avg(iwgt61) AS iwgt61
  FROM pairs WHERE securityType IS NOT NULL GROUP BY securityType),
peer AS (
  SELECT securityType, v.code AS Code, v.w AS Weight, RSQ
  FROM means, LATERAL (VALUES ('N01', iwgt1), ('N02', iwgt2), ('N03', iwgt3), ('N04', iwgt4), ('N05', iwgt5), ('N06', iwgt6), ('N07', iwgt7), ('N08', iwgt8), ('N09', iwgt9), ('N10', iwgt10), ('N11', iwgt11), ('N12', iwgt12), ('N13', iwgt13), ('N14', iwgt14), ('N15', iwgt15), ('N16', iwgt16), ('N17', iwgt17), ('N18', iwgt18), ('N19', iwgt19), ('N20', iwgt20), ('N21', iwgt21), ('N22', iwgt22), ('N23', iwgt23), ('N24', iwgt24), ('N25', iwgt25), ('N26', iwgt26), ('N27', iwgt27), ('N28', iwgt28), ('N29', iwgt29), ('N30', iwgt30), ('N31', iwgt31), ('N32', iwgt32), ('N33', iwgt33), ('N34', iwgt34), ('N35', iwgt35), ('N36', iwgt36), ('N37', iwgt37), ('N38', iwgt38), ('N39', iwgt39), ('N40', iwgt40), ('N41', iwgt41), ('N42', iwgt42), ('N43', iwgt43), ('N44', iwgt44), ('N45', iwgt45), ('N46', iwgt46), ('N47', iwgt47), ('N48', iwgt48), ('N49', iwgt49), ('N50', iwgt50), ('N51', iwgt51), ('N52', iwgt52), ('N53', iwgt53), ('N54', iwgt54), ('N55', iwgt55), ('N56', iwgt56), ('N57', iwgt57), ('N58', iwgt58), ('N59', iwgt59), ('N60', iwgt60), ('N61', iwgt61)) v(code, w) WHERE v.w > 0),
model_rows AS (
  SELECT DISTINCT Name, v.code AS Code, v.w AS Weight
  FROM pairs, LATERAL (VALUES ('N01', iwgt1), ('N02', iwgt2), ('N03', iwgt3), ('N04', iwgt4), ('N05', iwgt5), ('N06', iwgt6), ('N07', iwgt7), ('N08', iwgt8), ('N09', iwgt9), ('N10', iwgt10), ('N11', iwgt11), ('N12', iwgt12), ('N13', iwgt13), ('N14', iwgt14), ('N15', iwgt15), ('N16', iwgt16), ('N17', iwgt17), ('N18', iwgt18), ('N19', iwgt19), ('N20', iwgt20), ('N21', iwgt21), ('N22', iwgt22), ('N23', iwgt23), ('N24', iwgt24), ('N25', iwgt25), ('N26', iwgt26), ('N27', iwgt27), ('N28', iwgt28), ('N29', iwgt29), ('N30', iwgt30), ('N31', iwgt31), ('N32', iwgt32), ('N33', iwgt33), ('N34', iwgt34), ('N35', iwgt35), ('N36', iwgt36), ('N37', iwgt37), ('N38', iwgt38), ('N39', iwgt39), ('N40', iwgt40), ('N41', iwgt41), ('N42', iwgt42), ('N43', iwgt43), ('N44', iwgt44), ('N45', iwgt45), ('N46', iwgt46), ('N47', iwgt47), ('N48', iwgt48), ('N49', iwgt49), ('N50', iwgt50), ('N51', iwgt51), ('N52', iwgt52), ('N53', iwgt53), ('N54', iwgt54), ('N55', iwgt55), ('N56', iwgt56), ('N57', iwgt57), ('N58', iwgt58), ('N59', iwgt59), ('N60', iwgt60), ('N61', iwgt61)) v(code, w) WHERE v.w > 0),
replaced AS (SELECT DISTINCT Name FROM chosen),
targets AS (SELECT Name FROM nullf WHERE Name NOT IN (SELECT Name FROM replaced)),
ttypes AS (
  SELECT DISTINCT counterpartyName AS Name, securityType FROM issuers
  WHERE asset_class = 'GC' AND securityType IS NOT NULL AND counterpartyName IN (SELECT Name FROM targets)),
peer_rows AS (SELECT t.Name, t.securityType, p.Code, p.Weight FROM ttypes t JOIN peer p ON p.securityType = t.securityType),
ncodes AS (SELECT DISTINCT factorcode AS Code FROM factor_codes WHERE starts_with(factorcode, 'N')),
equal_rows AS (
  SELECT t.Name, c.Code, 1.0 / (SELECT count(*) FROM ncodes) AS Weight
  FROM targets t, ncodes c WHERE t.Name NOT IN (SELECT Name FROM peer_rows)),
user_rows AS (
  SELECT counterpartyName AS Name, factors AS Code, weights AS Weight FROM factor_loadings
  WHERE asset_class = 'GC' AND factors IS NOT NULL
    AND counterpartyName IN (SELECT counterpartyName FROM issuers WHERE asset_class = 'GC')
    AND counterpartyName NOT IN (SELECT Name FROM replaced)),
corp AS (
  SELECT DISTINCT * FROM (
    SELECT Name, Code, Weight, 'user' AS source FROM user_rows
    UNION ALL SELECT Name, Code, Weight, 'model' FROM model_rows
    UNION ALL SELECT Name, Code, Weight, 'peers' FROM peer_rows
    UNION ALL SELECT Name, Code, Weight, 'equal' FROM equal_rows))
SELECT Name, Code, Weight FROM model_rows
