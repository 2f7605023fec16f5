-- Holdings without full-row repeats, keeping the first position and a copy count.
SELECT portfolioName, folder, counterpartyName, instrumentName, Weights, CurrencyHedge,
       min(line_no) AS line_no, count(*) AS copies
FROM holdings GROUP BY ALL
