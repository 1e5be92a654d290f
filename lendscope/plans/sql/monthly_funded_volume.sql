-- Funded loans, funded amount and requested amount per month of the effective funded day.
WITH f AS (
    SELECT CASE WHEN funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(posted_date AS DATE) ELSE CAST(funded_date AS DATE) END AS funded_on, funded_amount, loan_amount FROM loans WHERE status = 'funded'
)
SELECT CAST(date_trunc('month', funded_on) AS DATE) AS month, count(*) AS number_funded,
       CAST(sum(funded_amount) AS BIGINT) AS amount_funded, CAST(sum(loan_amount) AS BIGINT) AS loan_amount
FROM f WHERE funded_on IS NOT NULL GROUP BY 1
