-- The rates of each cohort side by side.
SELECT source, start_date, strftime(start_date, '%d.%m.%Y') AS cohort_label,
       rates[0] AS d0, rates[1] AS d1, rates[2] AS d2, rates[3] AS d3, rates[4] AS d4, rates[5] AS d5,
       rates[6] AS d6, rates[7] AS d7, rates[8] AS d8, rates[9] AS d9, rates[10] AS d10, rates[11] AS d11,
       rates[12] AS d12, rates[13] AS d13, rates[14] AS d14, rates[15] AS d15, rates[16] AS d16,
       rates[17] AS d17, rates[18] AS d18, rates[19] AS d19, rates[20] AS d20
FROM (SELECT source, start_date, map_from_entries(list((n_days, rr))) AS rates FROM {{cohort_retention}} GROUP BY ALL)
