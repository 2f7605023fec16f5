-- Positive industry weights of every factor-model row as long rows.
SELECT line_no, pid, v.code AS Code, v.w AS Weight
FROM firm_factors, LATERAL (VALUES ('N01', iwgt1), ('N02', iwgt2), ('N03', iwgt3), ('N04', iwgt4), ('N05', iwgt5), ('N06', iwgt6), ('N07', iwgt7), ('N08', iwgt8), ('N09', iwgt9), ('N10', iwgt10), ('N11', iwgt11), ('N12', iwgt12), ('N13', iwgt13), ('N14', iwgt14), ('N15', iwgt15), ('N16', iwgt16), ('N17', iwgt17), ('N18', iwgt18), ('N19', iwgt19), ('N20', iwgt20), ('N21', iwgt21), ('N22', iwgt22), ('N23', iwgt23), ('N24', iwgt24), ('N25', iwgt25), ('N26', iwgt26), ('N27', iwgt27), ('N28', iwgt28), ('N29', iwgt29), ('N30', iwgt30), ('N31', iwgt31), ('N32', iwgt32), ('N33', iwgt33), ('N34', iwgt34), ('N35', iwgt35), ('N36', iwgt36), ('N37', iwgt37), ('N38', iwgt38), ('N39', iwgt39), ('N40', iwgt40), ('N41', iwgt41), ('N42', iwgt42), ('N43', iwgt43), ('N44', iwgt44), ('N45', iwgt45), ('N46', iwgt46), ('N47', iwgt47), ('N48', iwgt48), ('N49', iwgt49), ('N50', iwgt50), ('N51', iwgt51), ('N52', iwgt52), ('N53', iwgt53), ('N54', iwgt54), ('N55', iwgt55), ('N56', iwgt56), ('N57', iwgt57), ('N58', iwgt58), ('N59', iwgt59), ('N60', iwgt60), ('N61', iwgt61)) v(code, w) WHERE v.w > 0
