-- Country factor code of every factor-model row from its one-hot columns.
SELECT line_no, pid, coalesce(CASE WHEN cwgt30 = 1 THEN 'C30' END, CASE WHEN cwgt29 = 1 THEN 'C29' END, CASE WHEN cwgt28 = 1 THEN 'C28' END, CASE WHEN cwgt27 = 1 THEN 'C27' END, CASE WHEN cwgt26 = 1 THEN 'C26' END, CASE WHEN cwgt25 = 1 THEN 'C25' END, CASE WHEN cwgt24 = 1 THEN 'C24' END, CASE WHEN cwgt23 = 1 THEN 'C23' END, CASE WHEN cwgt22 = 1 THEN 'C22' END, CASE WHEN cwgt21 = 1 THEN 'C21' END, CASE WHEN cwgt20 = 1 THEN 'C20' END, CASE WHEN cwgt19 = 1 THEN 'C19' END, CASE WHEN cwgt18 = 1 THEN 'C18' END, CASE WHEN cwgt17 = 1 THEN 'C17' END, CASE WHEN cwgt16 = 1 THEN 'C16' END, CASE WHEN cwgt15 = 1 THEN 'C15' END, CASE WHEN cwgt14 = 1 THEN 'C14' END, CASE WHEN cwgt13 = 1 THEN 'C13' END, CASE WHEN cwgt12 = 1 THEN 'C12' END, CASE WHEN cwgt11 = 1 THEN 'C11' END, CASE WHEN cwgt10 = 1 THEN 'C10' END, CASE WHEN cwgt9 = 1 THEN 'C09' END, CASE WHEN cwgt8 = 1 THEN 'C08' END, CASE WHEN cwgt7 = 1 THEN 'C07' END, CASE WHEN cwgt6 = 1 THEN 'C06' END, CASE WHEN cwgt5 = 1 THEN 'C05' END, CASE WHEN cwgt4 = 1 THEN 'C04' END, CASE WHEN cwgt3 = 1 THEN 'C03' END, CASE WHEN cwgt2 = 1 THEN 'C02' END, CASE WHEN cwgt1 = 1 THEN 'C01' END) AS CountryCode FROM firm_factors
