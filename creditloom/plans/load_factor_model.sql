-- Factor model per row: normalised id, R-squared, country, count and total of positive industry weights.
SELECT line_no, CASE WHEN length(replace(pid, 'PID_', '')) < 6 THEN lpad(replace(pid, 'PID_', ''), 6, '0') ELSE replace(pid, 'PID_', '') END AS pid, RSQ, coalesce(CASE WHEN cwgt30 = 1 THEN 'C30' END, CASE WHEN cwgt29 = 1 THEN 'C29' END, CASE WHEN cwgt28 = 1 THEN 'C28' END, CASE WHEN cwgt27 = 1 THEN 'C27' END, CASE WHEN cwgt26 = 1 THEN 'C26' END, CASE WHEN cwgt25 = 1 THEN 'C25' END, CASE WHEN cwgt24 = 1 THEN 'C24' END, CASE WHEN cwgt23 = 1 THEN 'C23' END, CASE WHEN cwgt22 = 1 THEN 'C22' END, CASE WHEN cwgt21 = 1 THEN 'C21' END, CASE WHEN cwgt20 = 1 THEN 'C20' END, CASE WHEN cwgt19 = 1 THEN 'C19' END, CASE WHEN cwgt18 = 1 THEN 'C18' END, CASE WHEN cwgt17 = 1 THEN 'C17' END, CASE WHEN cwgt16 = 1 THEN 'C16' END, CASE WHEN cwgt15 = 1 THEN 'C15' END, CASE WHEN cwgt14 = 1 THEN 'C14' END, CASE WHEN cwgt13 = 1 THEN 'C13' END, CASE WHEN cwgt12 = 1 THEN 'C12' END, CASE WHEN cwgt11 = 1 THEN 'C11' END, CASE WHEN cwgt10 = 1 THEN 'C10' END, CASE WHEN cwgt9 = 1 THEN 'C09' END, CASE WHEN cwgt8 = 1 THEN 'C08' END, CASE WHEN cwgt7 = 1 THEN 'C07' END, CASE WHEN cwgt6 = 1 THEN 'C06' END, CASE WHEN cwgt5 = 1 THEN 'C05' END, CASE WHEN cwgt4 = 1 THEN 'C04' END, CASE WHEN cwgt3 = 1 THEN 'C03' END, CASE WHEN cwgt2 = 1 THEN 'C02' END, CASE WHEN cwgt1 = 1 THEN 'C01' END) AS CountryCode,
       CAST((CASE WHEN iwgt1 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt2 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt3 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt4 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt5 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt6 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt7 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt8 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt9 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt10 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt11 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt12 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt13 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt14 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt15 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt16 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt17 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt18 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt19 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt20 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt21 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt22 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt23 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt24 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt25 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt26 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt27 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt28 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt29 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt30 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt31 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt32 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt33 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt34 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt35 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt36 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt37 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt38 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt39 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt40 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt41 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt42 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt43 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt44 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt45 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt46 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt47 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt48 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt49 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt50 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt51 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt52 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt53 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt54 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt55 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt56 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt57 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt58 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt59 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt60 > 0 THEN 1 ELSE 0 END) + (CASE WHEN iwgt61 > 0 THEN 1 ELSE 0 END) AS INTEGER) AS n_industries,
       CAST((CASE WHEN iwgt1 > 0 THEN iwgt1 ELSE 0 END) + (CASE WHEN iwgt2 > 0 THEN iwgt2 ELSE 0 END) + (CASE WHEN iwgt3 > 0 THEN iwgt3 ELSE 0 END) + (CASE WHEN iwgt4 > 0 THEN iwgt4 ELSE 0 END) + (CASE WHEN iwgt5 > 0 THEN iwgt5 ELSE 0 END) + (CASE WHEN iwgt6 > 0 THEN iwgt6 ELSE 0 END) + (CASE WHEN iwgt7 > 0 THEN iwgt7 ELSE 0 END) + (CASE WHEN iwgt8 > 0 THEN iwgt8 ELSE 0 END) + (CASE WHEN iwgt9 > 0 THEN iwgt9 ELSE 0 END) + (CASE WHEN iwgt10 > 0 THEN iwgt10 ELSE 0 END) + (CASE WHEN iwgt11 > 0 THEN iwgt11 ELSE 0 END) + (CASE WHEN iwgt12 > 0 THEN iwgt12 ELSE 0 END) + (CASE WHEN iwgt13 > 0 THEN iwgt13 ELSE 0 END) + (CASE WHEN iwgt14 > 0 THEN iwgt14 ELSE 0 END) + (CASE WHEN iwgt15 > 0 THEN iwgt15 ELSE 0 END) + (CASE WHEN iwgt16 > 0 THEN iwgt16 ELSE 0 END) + (CASE WHEN iwgt17 > 0 THEN iwgt17 ELSE 0 END) + (CASE WHEN iwgt18 > 0 THEN iwgt18 ELSE 0 END) + (CASE WHEN iwgt19 > 0 THEN iwgt19 ELSE 0 END) + (CASE WHEN iwgt20 > 0 THEN iwgt20 ELSE 0 END) + (CASE WHEN iwgt21 > 0 THEN iwgt21 ELSE 0 END) + (CASE WHEN iwgt22 > 0 THEN iwgt22 ELSE 0 END) + (CASE WHEN iwgt23 > 0 THEN iwgt23 ELSE 0 END) + (CASE WHEN iwgt24 > 0 THEN iwgt24 ELSE 0 END) + (CASE WHEN iwgt25 > 0 THEN iwgt25 ELSE 0 END) + (CASE WHEN iwgt26 > 0 THEN iwgt26 ELSE 0 END) + (CASE WHEN iwgt27 > 0 THEN iwgt27 ELSE 0 END) + (CASE WHEN iwgt28 > 0 THEN iwgt28 ELSE 0 END) + (CASE WHEN iwgt29 > 0 THEN iwgt29 ELSE 0 END) + (CASE WHEN iwgt30 > 0 THEN iwgt30 ELSE 0 END) + (CASE WHEN iwgt31 > 0 THEN iwgt31 ELSE 0 END) + (CASE WHEN iwgt32 > 0 THEN iwgt32 ELSE 0 END) + (CASE WHEN iwgt33 > 0 THEN iwgt33 ELSE 0 END) + (CASE WHEN iwgt34 > 0 THEN iwgt34 ELSE 0 END) + (CASE WHEN iwgt35 > 0 THEN iwgt35 ELSE 0 END) + (CASE WHEN iwgt36 > 0 THEN iwgt36 ELSE 0 END) + (CASE WHEN iwgt37 > 0 THEN iwgt37 ELSE 0 END) + (CASE WHEN iwgt38 > 0 THEN iwgt38 ELSE 0 END) + (CASE WHEN iwgt39 > 0 THEN iwgt39 ELSE 0 END) + (CASE WHEN iwgt40 > 0 THEN iwgt40 ELSE 0 END) + (CASE WHEN iwgt41 > 0 THEN iwgt41 ELSE 0 END) + (CASE WHEN iwgt42 > 0 THEN iwgt42 ELSE 0 END) + (CASE WHEN iwgt43 > 0 THEN iwgt43 ELSE 0 END) + (CASE WHEN iwgt44 > 0 THEN iwgt44 ELSE 0 END) + (CASE WHEN iwgt45 > 0 THEN iwgt45 ELSE 0 END) + (CASE WHEN iwgt46 > 0 THEN iwgt46 ELSE 0 END) + (CASE WHEN iwgt47 > 0 THEN iwgt47 ELSE 0 END) + (CASE WHEN iwgt48 > 0 THEN iwgt48 ELSE 0 END) + (CASE WHEN iwgt49 > 0 THEN iwgt49 ELSE 0 END) + (CASE WHEN iwgt50 > 0 THEN iwgt50 ELSE 0 END) + (CASE WHEN iwgt51 > 0 THEN iwgt51 ELSE 0 END) + (CASE WHEN iwgt52 > 0 THEN iwgt52 ELSE 0 END) + (CASE WHEN iwgt53 > 0 THEN iwgt53 ELSE 0 END) + (CASE WHEN iwgt54 > 0 THEN iwgt54 ELSE 0 END) + (CASE WHEN iwgt55 > 0 THEN iwgt55 ELSE 0 END) + (CASE WHEN iwgt56 > 0 THEN iwgt56 ELSE 0 END) + (CASE WHEN iwgt57 > 0 THEN iwgt57 ELSE 0 END) + (CASE WHEN iwgt58 > 0 THEN iwgt58 ELSE 0 END) + (CASE WHEN iwgt59 > 0 THEN iwgt59 ELSE 0 END) + (CASE WHEN iwgt60 > 0 THEN iwgt60 ELSE 0 END) + (CASE WHEN iwgt61 > 0 THEN iwgt61 ELSE 0 END) AS DOUBLE) AS industry_total
FROM firm_factors
