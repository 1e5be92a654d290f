-- Funded loans, amount, mean requested amount and share of the year's amount per activity and year.
WITH f AS (
    SELECT activity, CASE WHEN funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(posted_date AS DATE) ELSE CAST(funded_date AS DATE) END AS funded_on, funded_amount, loan_amount FROM loans WHERE status = 'funded'
), g AS (
    SELECT activity, CAST(year(funded_on) AS INTEGER) AS year, count(*) AS loans,
           CAST(sum(funded_amount) AS BIGINT) AS amount, CAST(avg(loan_amount) AS DOUBLE) AS mean_loan_amount
    FROM f WHERE funded_on IS NOT NULL GROUP BY 1, 2
)
SELECT activity, year, loans, amount, mean_loan_amount,
       CASE WHEN sum(amount) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE amount / CAST(sum(amount) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM g
